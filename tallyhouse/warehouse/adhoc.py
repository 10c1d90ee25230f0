"""Run ad hoc Spark SQL against a warehouse, rejecting anything other than a single query.

Validation guards against mistakes but is not a security boundary: a query can still read any file the
session can access, so also give untrusted users read-only credentials.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import QueryAnalysisError, QueryRejectedError
from tallyhouse.warehouse.catalog import register_table
from tallyhouse.warehouse.store import RAW, Warehouse

# Plan nodes that execute code outside the query: external scripts and arbitrary Java methods.
_CODE_EXECUTION_NODES = {
    "org.apache.spark.sql.catalyst.plans.logical.ScriptTransformation": "an external script",
    "org.apache.spark.sql.catalyst.expressions.CallMethodViaReflection": "a Java method",
    "org.apache.spark.sql.catalyst.expressions.TryReflect": "a Java method",
}
_TRAILING_SEMICOLON = re.compile(r";(?=(?:\s|--[^\n]*|/\*.*?\*/)*+\Z)", re.DOTALL)
_catalog_lock = threading.Lock()


def read_only_sql(warehouse: Warehouse, sql_text: str) -> DataFrame:
    """Return the full result of a single query. CTEs, comments and a trailing semicolon are allowed.

    Staging tables and marts can be referenced by unqualified name, and any table as ``layer.name``. With a
    metastore, qualified names resolve to the view last created by ``register_table``. Name bindings are scoped
    to this call. Raises ``QueryRejectedError`` before execution if the query is not allowed, or
    ``QueryAnalysisError`` if analysis fails.
    """
    query, _ = _parse(warehouse.spark, sql_text)
    with _catalog_lock, _bind_temp_views(warehouse, query) as bound_query:
        try:
            result = warehouse.spark.sql(bound_query)
        except AnalysisException as error:
            raise QueryAnalysisError(error.getMessage()) from None
    plan = result._jdf.queryExecution().analyzed().toJSON()
    for node, description in _CODE_EXECUTION_NODES.items():
        if f'"class":"{node}"' in plan:
            raise QueryRejectedError(f"a query may not call {description}")
    return result


def get_referenced_tables(spark: SparkSession, sql_text: str) -> set[str]:
    """Return the lowercase table names a query references, as ``name`` or ``layer.name``."""
    relations = re.findall(r"'UnresolvedRelation \[(.*?)\]", _parse(spark, sql_text)[1])
    return {relation.lower().replace(", ", ".") for relation in relations}


def _parse(spark: SparkSession, sql_text: str) -> tuple[str, str]:
    """Return the query without its terminating semicolon (as determined by Spark's parser) and its parsed plan."""
    parser = spark._jsparkSession.sessionState().sqlParser()
    for end in (
        len(sql_text),
        *(match.start() for match in _TRAILING_SEMICOLON.finditer(sql_text)),
    ):
        try:
            return sql_text[:end], parser.parseQuery(sql_text[:end]).treeString()
        except ParseException as error:
            reason = error.getMessage()
    raise QueryRejectedError(f"only a single query is allowed: {reason}")


@contextmanager
def _bind_temp_views(warehouse: Warehouse, query: str) -> Iterator[str]:
    """Yield the query with its referenced tables bound to their current files, using views that are dropped on exit."""
    catalog = warehouse.spark.catalog
    query_lower = query.lower()
    temp_views = {}
    # A metastore is shared with other sessions, so a query must not write to it.
    is_in_memory_catalog = (
        warehouse.spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    )
    with ExitStack() as cleanup:
        for (layer, name), table in warehouse.tables().items():
            if name.lower() not in query_lower:
                continue
            if layer != RAW:
                temp_views[name] = f"table_{uuid.uuid4().hex}"
                table.read().createTempView(temp_views[name])
                cleanup.callback(catalog.dropTempView, temp_views[name])
            if is_in_memory_catalog and layer in query_lower:
                if not catalog.tableExists(f"{layer}.`{name}`"):
                    cleanup.callback(
                        warehouse.spark.sql, f"DROP VIEW IF EXISTS {layer}.`{name}`"
                    )
                register_table(warehouse, layer, name)
        ctes = ", ".join(
            f"`{name}` AS (TABLE {view})" for name, view in temp_views.items()
        )
        yield f"WITH {ctes} ({query}\n)" if temp_views else query
