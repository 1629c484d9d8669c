"""Model-based tests that apply random operations and check each version against a dictionary."""

import random
from collections import Counter
from datetime import date

import pytest

from dimlake.lake import LakeTable, Partitioning, inspection, maintenance
from dimlake.lake import table as table_module
from dimlake.plans.web_sales import CDC_MERGE_CLAUSES
from dimlake.sources.tables import union_all
from tests.support.results import assert_rows

DAYS = [date(1999, 3, 1), date(2000, 3, 1), date(2000, 4, 1), None]


class TableModel:
    """Applies operations to a table and tracks the expected state of each version."""

    def __init__(self, table, loaded, create_df, seed):
        self.table = table
        self.frame = create_df
        self.draw = random.Random(seed)
        self.states = [{}, {row[0]: row for row in loaded}]

    def merge_backlog(self):
        source, batches = [], []
        for _ in range(3):
            state = dict(self.states[-1])
            batch = f"batch {len(self.states)}"
            for key in self.draw.sample(range(9), 6):
                row = (key, self.draw.choice(["x", "y", None]), self.draw.choice(DAYS))
                operation = self.draw.choice("IUUD")
                source.append((*row, operation, batch))
                if key not in state or operation == "U":
                    state[key] = row
                elif operation == "D":
                    del state[key]
            self.states.append(state)
            batches.append(batch)
        source = self.frame(
            "k int, v string, day date, operation string, batch string", source
        )
        self.table.merge_batches(source, ["k"], CDC_MERGE_CLAUSES, "batch", batches)

    def update(self):
        self.table.update({"day": "DATE '2001-01-01'"}, where="v = 'x'")
        updated = {
            k: (k, v, date(2001, 1, 1))
            for k, v, _ in self.states[-1].values()
            if v == "x"
        }
        self.states.append(self.states[-1] | updated)

    def delete(self):
        self.table.delete("v = 'y'")
        self.states.append(
            {k: row for k, row in self.states[-1].items() if row[1] != "y"}
        )

    def overwrite(self):
        self.table.overwrite(self.table.read().filter("k % 2 = 0"))
        self.states.append({k: row for k, row in self.states[-1].items() if k % 2 == 0})

    def restore(self):
        version = self.draw.randrange(
            max(self.table.log.oldest_version(), 1), len(self.states)
        )
        self.table.restore(version)
        self.states.append(self.states[version])

    def compact(self):
        maintenance.compact(
            self.table, self.draw.choice([None, {2000, 200003}, {None}])
        )
        self.states.append(self.states[-1])

    def repartition(self):
        maintenance.change_partitioning(
            self.table, self.draw.choice([Partitioning("day", "month"), None])
        )
        self.states.append(self.states[-1])

    def verify(self):
        table = LakeTable(self.table.spark, self.table.path)
        retained = {s.version: s.total_rows for s in table.log.retained()}
        assert retained == {version: len(self.states[version]) for version in retained}
        assert_rows(
            union_all(
                table.read(v).selectExpr(f"{v} AS version", "*") for v in retained
            ),
            [
                (version, *row)
                for version in retained
                for row in self.states[version].values()
            ],
        )
        live_counts_df = (
            inspection.get_partition_stats(table, "day")
            .groupBy("version")
            .sum("live_rows")
        )
        assert_rows(live_counts_df, [item for item in retained.items() if item[1]])

        start_version = self.draw.choice(list(retained))
        replayed = Counter(self.states[start_version].values())
        for *row, sign in table.changes(start_version).collect():
            replayed[tuple(row)] += sign
        assert replayed == Counter(self.states[-1].values())


@pytest.mark.parametrize("seed", [1, 2])
def test_every_retained_version_matches_model(table, loaded, frame, monkeypatch, seed):
    monkeypatch.setattr(table_module, "BATCHES_PER_PASS", 2)
    model = TableModel(table, loaded, frame, seed)
    steps = [
        model.update,
        model.delete,
        model.overwrite,
        model.restore,
        model.compact,
        model.repartition,
    ]
    model.draw.shuffle(steps)
    for step_group in (steps[:3], steps[3:]):
        for step in (model.merge_backlog, *step_group):
            step()
        model.verify()
        maintenance.expire_versions(table, keep_last=5)
        model.verify()
