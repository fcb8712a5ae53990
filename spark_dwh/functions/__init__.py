"""Column-expression helpers; every helper returns a Column evaluated inside the JVM."""

from spark_dwh.functions.text import py_strip, title_case, url_quote

__all__ = ["py_strip", "title_case", "url_quote"]
