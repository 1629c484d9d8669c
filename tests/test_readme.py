"""Tests that the README examples run and that every CLI command is documented."""

import re
from pathlib import Path

import pytest

from dimlake.cli import main

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_python_examples_run(spark, datasets, folder):
    examples = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    assert examples
    for example in examples:
        exec(example, {"spark": spark, "data": datasets["small"], "lake": folder})


def test_all_cli_commands_are_documented(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    commands = re.findall(r"^    ([a-z-]+)", capsys.readouterr().out, re.MULTILINE)
    assert len(commands) > 20
    assert [
        c for c in commands if f"`{c}`" not in README and f"dimlake {c}" not in README
    ] == []
