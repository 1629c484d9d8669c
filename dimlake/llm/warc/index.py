"""Build a crawl index of all captures, ordered by URL key and time, with an external merge sort.

Each task sorts its captures into runs, splits them at shared range boundaries and writes them to
the shared folder. Each range then merges its segments of all runs using a loser tree. The sort key
ends with the record's archive and offset, so even captures with the same URL and timestamp can be
spread over as many ranges as needed.
"""

import bisect
import itertools
import math
import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dimlake.llm.support.arrays import to_lists
from dimlake.llm.support.documents import make_text_udf
from dimlake.operators.numbering import number_rows
from dimlake.workspace import materialize, staged

CAPTURES_PER_RANGE = 200_000

_ADDED_COLUMNS = ("url_key", "sort_key", "position", "capture_number")
_SAMPLES_PER_RANGE = 64
_URL = re.compile(
    r"(https?)://(?:[^/?#]*@)?([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?",
    re.DOTALL,
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}


def capture_histories(
    captures: DataFrame, range_captures: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Sort ``read_archives`` output by ``url_key``, ``captured_at``, ``archive`` and ``offset``.

    Adds ``url_key``, the zero-based global ``position``, and the one-based ``capture_number`` per
    URL key. Existing columns with these names are replaced, and any ``sort_key`` column is dropped.
    Partitions are in index order, and a task merges about ``range_captures`` captures at a time.

    A null URL gets an empty key, and null timestamps and record locations sort first. Ties,
    including duplicate rows, get consecutive numbers. Empty input produces an empty result.
    """
    keyed_df = _with_sort_key(captures.drop(*_ADDED_COLUMNS))
    with staged(keyed_df, "captures") as keyed_df:
        runs = materialize(
            _build_sorted_runs(
                keyed_df, _sample_range_bounds(keyed_df, range_captures)
            ),
            "capture_runs",
        )
    columns_ddl = keyed_df.drop("sort_key").schema.toDDL()
    schema = StructType.fromDDL(f"{columns_ddl}, position long, capture_number long")
    arrow_schema = to_arrow_schema(schema)
    return (
        runs.join(_compute_range_offsets(runs), "range")
        .repartitionByRange("range")
        .groupBy("range")
        .applyInArrow(
            lambda segments: _merge_range(segments).cast(arrow_schema), schema
        )
    )


def url_key(url: str) -> str:
    """The form under which a URL is filed, such as ``com,example,blog)/a?x=1&y=2``.

    The host is reversed and loses its ``www``, and the query is sorted. Scheme, user, default port,
    fragment, case and a closing slash are dropped. Any other text is only put in lower case.
    """
    url = url.strip().lower()
    if not (url_match := _URL.fullmatch(url)):
        return url
    scheme, host, port, path, query = url_match.groups("")
    labels = re.sub(r"^www\d*\.", "", host).strip(".").split(".")
    port = "" if port in ("", _DEFAULT_PORTS[scheme]) else f":{port}"
    query = query and "?" + "&".join(sorted(query.split("&")))
    return f"{','.join(reversed(labels))}{port}){path.rstrip('/') or '/'}{query}"


def merge_runs(runs: Sequence[Iterable]) -> Iterator:
    """Merge sorted runs using a loser tree, with one comparison per item per tree level.

    Each internal node stores the run that lost the comparison there. After the winning run yields
    an item, its next item is compared only with the losers on the path from its leaf to the root.
    """
    iterators = [iter(run) for run in runs] or [iter(())]
    heads = [next(iterator, None) for iterator in iterators]

    def precedes(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    num_leaves = len(iterators)
    losers = [0] * num_leaves
    winners = [0] * num_leaves + list(range(num_leaves))
    for node in range(num_leaves - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = num_leaves + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]


def _with_sort_key(captures: DataFrame) -> DataFrame:
    def to_sortable_hex(expr: str) -> str:
        """Return SQL that encodes a signed integer as 16 hex digits, preserving sort order."""
        return f"lpad(coalesce(hex(bigint({expr}) ^ shiftleft(1L, 63)), ''), 16, '0')"

    url_key_udf = make_text_udf(
        lambda urls: pa.array(map(url_key, urls.to_pylist())), "string"
    )
    key_parts = f"url_key, {to_sortable_hex('unix_micros(captured_at)')}, archive, {to_sortable_hex('offset')}"
    return captures.withColumn("url_key", url_key_udf("url")).withColumn(
        "sort_key", F.expr(f"binary(concat_ws(chr(0), {key_parts}))")
    )


def _sample_range_bounds(keyed_df: DataFrame, range_captures: int) -> list[bytes]:
    """Pick evenly spaced range boundaries from a sample of sort keys, sorted on the executors."""
    parallelism = keyed_df.sparkSession.sparkContext.defaultParallelism
    range_size = min(range_captures, math.ceil(keyed_df.count() / parallelism))
    samples_per_range = max(1, min(range_size, _SAMPLES_PER_RANGE))
    is_sampled = (
        pmod(xxhash64("sort_key"), lit(max(1, range_size // samples_per_range))) == 0
    )
    sample = number_rows(
        keyed_df.where(is_sampled).select("sort_key"), ["sort_key"], "number"
    )
    return sorted(
        row.sort_key
        for row in sample.where(f"number % {samples_per_range} = 0").collect()
    )


def _build_sorted_runs(keyed_df: DataFrame, range_bounds: list[bytes]) -> DataFrame:
    """Return one row per sorted run and range, with the capture count of its last URL key."""
    schema = StructType.fromDDL(
        "range long, size long, last_key string, last_captures long, "
        f"captures array<struct<{keyed_df.schema.toDDL()}>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def sort_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run = pa.RecordBatch.from_struct_array(batch["capture"]).sort_by("sort_key")
            url_keys = run["url_key"].to_pylist()
            range_ids = (
                bisect.bisect(range_bounds, key) for key in run["sort_key"].to_pylist()
            )
            segments, offsets = [], [0]
            for range_id, group in itertools.groupby(range_ids):
                start = offsets[-1]
                end = offsets[-1] + len(list(group))
                last_key_count = end - bisect.bisect_left(
                    url_keys, url_keys[end - 1], start, end
                )
                segments.append(
                    (range_id, end - start, url_keys[end - 1], last_key_count)
                )
                offsets.append(end)
            columns = [
                *map(pa.array, zip(*segments)),
                to_lists(run.to_struct_array(), offsets),
            ]
            yield pa.record_batch(columns, schema.names).cast(arrow_schema)

    return keyed_df.select(struct("*").alias("capture")).mapInArrow(
        sort_and_split, schema
    )


def _compute_range_offsets(runs: DataFrame) -> DataFrame:
    """Return each range's global offset, the last URL key before it and that key's count so far."""
    range_stats = (
        runs.groupBy("range", "last_key")
        .agg(F.sum("size").alias("size"), F.sum("last_captures").alias("captures"))
        .groupBy("range")
        .agg(
            F.sum("size").alias("size"),
            F.max(struct("last_key", "captures")).alias("end"),
        )
    )
    range_window = Window.orderBy("range")
    running_key_count = F.sum("end.captures").over(
        range_window.partitionBy("end.last_key")
    )
    return range_stats.withColumn("history", running_key_count).select(
        "range",
        (F.sum("size").over(range_window) - col("size")).alias("captures_before"),
        lag("end.last_key").over(range_window).alias("open_key"),
        lag("history").over(range_window).alias("open_captures"),
    )


def _merge_range(segments: pa.Table) -> pa.Table:
    runs = segments["captures"].combine_chunks()
    captures = pa.Table.from_struct_array(runs.flatten())
    entries = zip(captures["sort_key"].to_pylist(), itertools.count())
    merged = merge_runs(
        [list(itertools.islice(entries, n)) for n in segments["size"].to_pylist()]
    )
    captures = captures.take([row_index for _, row_index in merged]).drop_columns(
        "sort_key"
    )

    offset, previous_key, previous_count = (
        segments[name][0].as_py()
        for name in ("captures_before", "open_key", "open_captures")
    )
    capture_numbers = [
        number
        for key, group in itertools.groupby(captures["url_key"].to_pylist())
        for number, _ in enumerate(
            group, previous_count + 1 if key == previous_key else 1
        )
    ]
    captures = captures.append_column(
        "position", pa.array(range(offset, offset + len(captures)))
    )
    return captures.append_column("capture_number", pa.array(capture_numbers))
