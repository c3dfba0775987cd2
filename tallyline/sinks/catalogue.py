"""The list of tables that are current in a store, switched in one step.

A store writes every table to a new folder and then names the new folders in
``<root>/_catalogue/<version>``, a small text file put in place by one rename.
Readers open only the folders that the newest list names, so several tables
change together, and a stop at any time leaves the former tables readable. One
job at a time may write to a store.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession

from tallyline.sinks import storage

# Folders that this process wrote to each store; only these may be removed again.
_own: dict[str, set[str]] = {}


def _lists(spark: SparkSession, root: str) -> list[str]:
    path, fs = storage._fs(spark, f"{root}/_catalogue")
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(n for n in names if n.endswith(".json"))


def _read(spark: SparkSession, root: str, name: str) -> dict[str, str]:
    path, fs = storage._fs(spark, f"{root}/_catalogue/{name}")
    stream = fs.open(path)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def current(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of every current table of a store, by table name."""
    root = root.rstrip("/")
    lists = _lists(spark, root)
    return {name: f"{root}/{folder}" for name, folder in _read(spark, root, lists[-1]).items()} if lists else {}


def switch(spark: SparkSession, root: str, folders: Mapping[str, str]) -> None:
    """Make the given folders (under ``root``) the current tables of their names, all at once."""
    root = root.rstrip("/")
    inside = {name: folder.removeprefix(f"{root}/") for name, folder in folders.items()}
    _own.setdefault(root, set()).update(inside.values())
    former = {name: folder.removeprefix(f"{root}/") for name, folder in current(spark, root).items()}
    version = storage.new_version()
    draft, fs = storage._fs(spark, f"{root}/_catalogue/{version}.draft")
    stream = fs.create(draft)
    stream.write(bytearray(json.dumps({**former, **inside}).encode()))
    stream.close()
    if not fs.rename(draft, storage._fs(spark, f"{root}/_catalogue/{version}.json")[0]):
        raise RuntimeError(f"could not switch the tables of {root}")


def remove_superseded(spark: SparkSession, root: str, keep: int = 3) -> None:
    """Delete folders that this process wrote and that none of the last ``keep`` lists names.

    Readers that opened one of those lists still find all their files.
    """
    root = root.rstrip("/")
    named = {folder for name in _lists(spark, root)[-keep:] for folder in _read(spark, root, name).values()}
    for folder in _own.get(root, set()) - named:
        path, fs = storage._fs(spark, f"{root}/{folder}")
        fs.delete(path, True)
        _own[root].discard(folder)
