"""Test that the README example runs as written."""

import re
from pathlib import Path


def test_python_example(spark, sample_dir, tmp_path, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(example, {"spark": spark, "data_dir": sample_dir, "runs_dir": str(tmp_path)})
    assert "rmse" in capsys.readouterr().out
