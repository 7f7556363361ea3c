"""Named parameter lists from JSON files, such as instance types to track, regions and zones.

Three forms are read, each a whole document of any layout:

* an object of arrays, ``{"gpuInstances": [...], "cpuInstances": [...]}``: one list per name
* region objects, ``{"Regions": [{"RegionName": ..., "Endpoint": ...}, ...]}``: their ``RegionName`` values
* a bare array: a list named after its file
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_STRICT = {"mode": "FAILFAST"}


def _list_name(name: Column) -> Column:
    """``gpuInstances`` and ``Regions`` as ``gpu_instances`` and ``regions``."""
    return F.lower(F.regexp_replace(name, "(?<=[a-z0-9])([A-Z])", "_$1"))


def read_parameter_lists(spark: SparkSession, path: str) -> DataFrame:
    """Columns ``list_name`` and ``items`` of every list in the JSON files of a folder; items keep their order and repeats.

    A file that is no such document is an error.
    """
    files = spark.read.text(path, wholetext=True, pathGlobFilter="*.json").select(
        F.trim(F.regexp_replace("value", r"^[\s﻿]+", "")).alias("document"),
        F.regexp_replace(F.col("_metadata.file_name"), r"\.json$", "").alias("file"))
    bare = F.col("document").startswith("[")
    named = files.filter(~bare).select(F.explode(F.from_json("document", "map<string, string>", _STRICT)).alias("name", "list"))
    lists = files.filter(bare).select(F.col("file").alias("name"), F.col("document").alias("list")).unionByName(named)
    regions = F.transform(F.from_json("list", "array<struct<RegionName: string>>", _STRICT), lambda region: region["RegionName"])
    items = F.when(F.col("list").rlike(r"^\[\s*\{"), regions).otherwise(F.from_json("list", "array<string>", _STRICT))
    return lists.select(_list_name(F.col("name")).alias("list_name"), items.alias("items"))
