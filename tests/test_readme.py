"""Smoke test for the Python examples in the README."""

import re
from pathlib import Path


def test_readme_examples_run_in_order(spark, tmp_path, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    examples = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec("\n".join(examples).replace('"out/', f'"{tmp_path}/'), {})
    assert "weighted_f1" in capsys.readouterr().out
