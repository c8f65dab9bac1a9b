"""Fingerprint input files and settings so jobs can detect stale tables."""

import hashlib
from collections.abc import Mapping
from functools import partial
from types import CodeType, FunctionType, MethodType, ModuleType

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tickertone.sources.tables import batched_listing, get_table_path


def list_input_files(
    spark: SparkSession, data_dir: str, *table_names: str
) -> DataFrame:
    """List the path, size and modification time of each input table file without opening it."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    with batched_listing(spark):
        return reader.load(
            [get_table_path(data_dir, name) for name in table_names]
        ).drop("content")


def compute_fingerprint(*inputs: object) -> str:
    """Return a short hash of tables and settings that is deterministic across processes.

    DataFrames are hashed by their rows, functions by their code and captured values, and other
    objects by their class and public attributes. External data that a function reads, such as a
    model file, is not tracked, so give each new version of such a file a new name.
    """
    return hashlib.sha256(repr(_described(inputs, frozenset())).encode()).hexdigest()[
        :20
    ]


def _described(value: object, enclosing: frozenset[int]) -> object:
    if id(value) in enclosing:
        return ...
    recurse = partial(_described, enclosing=enclosing | {id(value)})
    match value:
        case DataFrame():
            return tuple(
                value.selectExpr("sum(CAST(xxhash64(*) AS DECIMAL(20)))").first()
            )
        case np.ndarray():
            return recurse(value.tolist())
        case Mapping():
            return recurse(list(value.items()))
        case list() | tuple():
            return [*map(recurse, value)]
        case set() | frozenset():
            return sorted(repr(recurse(member)) for member in value)
        case partial():
            return recurse((value.func, value.args, value.keywords))
        case MethodType():
            return recurse((value.__func__, value.__self__))
        case FunctionType():
            closure_values = [cell.cell_contents for cell in value.__closure__ or ()]
            return recurse(
                (
                    value.__code__,
                    value.__defaults__,
                    value.__kwdefaults__,
                    closure_values,
                )
            )
        case CodeType():
            return recurse((value.co_code, value.co_names, value.co_consts))
        case type():
            methods = [
                attr for attr in vars(value).values() if isinstance(attr, FunctionType)
            ]
            return recurse((value.__qualname__, value.__bases__, methods))
    if isinstance(value, ModuleType) or not hasattr(value, "__dict__"):
        return value
    return recurse(
        (type(value), {k: v for k, v in vars(value).items() if not k.startswith("_")})
    )
