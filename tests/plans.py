"""Capturing the text of a physical plan through the public explain()."""

import contextlib
import io


def plan_text(df, mode: str = "formatted") -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()


PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def has_python_udf(text: str) -> bool:
    return any(op in text for op in PYTHON_OPERATORS)
