"""Run ad hoc analyst SQL against the staging views and marts.

Statements reference models by unqualified name. Spark parses and resolves them; this module
only checks what the analyzed plan would read. It guards a shared session against mistakes
and unauthorized reads, but does not replace access control on the underlying storage.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from dealwright.plans.models import MART_NAMES, STAGING_VIEWS
from dealwright.sinks.catalog import Namespaces, qualified

# Plan leaf nodes that read no stored data: literal rows, ranges and CTE references.
_ALLOWED_LEAF_NODES = {
    "OneRowRelation",
    "LocalRelation",
    "ResolvedInlineTable",
    "Range",
    "CTERelationRef",
    "UnionLoopRef",
}

# Catalyst expressions for reflect(), java_method() and try_reflect(), which run any Java method.
_REFLECTION_EXPRESSIONS = {"CallMethodViaReflection", "TryReflect"}


class StatementRejectedError(PermissionError):
    """Raised when a statement is not a valid query or accesses more than the published models."""


class Dashboard:
    def __init__(self, spark: SparkSession, namespaces: Namespaces = Namespaces()):
        self._spark = spark
        models = [(namespaces.staging, view.name) for view in STAGING_VIEWS]
        models += [(namespaces.marts, name) for name in MART_NAMES]
        self._models = [(namespace.lower(), name) for namespace, name in models]

    def sql(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run a read-only query, binding ``parameters`` to its ``:name`` markers."""
        statement = statement.strip().rstrip(";")
        self._require_query(statement)
        model_ctes = [
            f"{name} AS (SELECT * FROM {qualified(namespace, name)})"
            for namespace, name in self._models
            if self._spark.catalog.tableExists(qualified(namespace, name))
        ]
        if not model_ctes:
            raise StatementRejectedError("No model has been published yet.")
        query = f"WITH {', '.join(model_ctes)} (\n{statement}\n)"
        try:
            result_df = self._spark.sql(query, dict(parameters or {}))
        except AnalysisException as error:
            raise StatementRejectedError(_sanitize_error(error, statement)) from None
        self._require_published_sources(result_df._jdf.queryExecution().analyzed())
        return result_df

    def _require_query(self, statement: str) -> None:
        """Reject anything but a single query up front, because Spark executes commands eagerly."""
        if "${" in statement:
            raise StatementRejectedError(
                "Settings and environment variables cannot be substituted."
            )
        try:
            self._spark._jsparkSession.sessionState().sqlParser().parseQuery(statement)
        except ParseException as error:
            raise StatementRejectedError(
                f"Only a single query is allowed: {error}"
            ) from None

    def _require_published_sources(self, node: JavaObject) -> None:
        node_name = node.nodeName()
        if node_name == "View":
            self._require_published(node.desc())
        elif node_name == "LogicalRelation" and node.catalogTable().isDefined():
            self._require_published(node.catalogTable().get())
        elif node_name == "ScriptTransformation" or any(
            map(_uses_reflection, _iter_scala_seq(node.expressions()))
        ):
            raise StatementRejectedError("Scripts and Java methods cannot be called.")
        elif node.children().isEmpty() and node_name not in _ALLOWED_LEAF_NODES:
            raise StatementRejectedError(
                "Only the staging views and marts can be read."
            )
        else:
            for child in (
                *_iter_scala_seq(node.children()),
                *_iter_scala_seq(node.subqueries()),
            ):
                self._require_published_sources(child)

    def _require_published(self, table: JavaObject) -> None:
        table_id = table.identifier()
        if (
            table_id.database().isEmpty()
            or (table_id.database().get(), table_id.table()) not in self._models
        ):
            raise StatementRejectedError(
                f"{table.qualifiedName()} is not a published model."
            )


def _sanitize_error(error: AnalysisException, statement: str) -> str:
    """Return the error condition and only those details that appear in the statement.

    Spark's suggestions could otherwise leak raw column names.
    """
    details = (
        value.replace("`", "").strip('"')
        for value in error.getMessageParameters().values()
    )
    return ": ".join(
        [str(error.getCondition()), *(d for d in details if d and d in statement)]
    )


def _uses_reflection(expression: JavaObject) -> bool:
    return expression.nodeName() in _REFLECTION_EXPRESSIONS or any(
        map(_uses_reflection, _iter_scala_seq(expression.children()))
    )


def _iter_scala_seq(sequence: JavaObject) -> Iterator[JavaObject]:
    return (sequence.apply(index) for index in range(sequence.size()))
