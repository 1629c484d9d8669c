"""Check that the example in the package README runs."""

import re
from importlib.resources import files


def test_python_example_runs(spark, datasets, folder):
    readme = files("dimlake.llm").joinpath("README.md").read_text(encoding="utf-8")
    [example] = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(example, {"spark": spark, "data": datasets["small"], "work": folder})
