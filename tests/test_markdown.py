"""Markdown folders: every file once, whatever its name, and a flat folder read by many tasks."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from spark_dwh.sources.markdown import read_markdown


def test_every_file_is_read_once_and_by_many_tasks(spark, scratch):
    notes = {"_hidden.md": "a", ".dot.md": "", "ä b.md": "line\r\nend\n", "x/y/z/deep.md": "é", "x/_/n.md": "n",
             **{f"flat{i}.md": str(i) for i in range(40)}}
    for path, text in {**notes, "no.MD": "1", "x/no.txt": "2"}.items():
        os.makedirs(os.path.dirname(f"{scratch}/{path}"), exist_ok=True)
        with open(f"{scratch}/{path}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    os.makedirs(f"{scratch}/empty.md")
    for root in (scratch, f"file://{scratch}/"):
        found = read_markdown(spark, root).withColumn("task", F.spark_partition_id()).collect()
        assert sorted((r.path, r.text) for r in found) == sorted(notes.items())
        assert len({r.task for r in found}) > 1
