"""The columns of the stored trip fact, which may change while the table stays in use.

Every upsert writes, and every reader sees, the columns of the model that was
set last. Stored months keep their files: a column they lack reads as NULL, and one
that the model no longer has is passed over, until an upsert rewrites the month.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructField, StructType

from tripmart.operators.star import DEDUP_ORDER, LAYOUT_KEYS, fact_rows
from tripmart.schemas import FACT_TRIPS


@dataclass(frozen=True)
class FactModel:
    """Columns of the fact in order, and the expression of each that isn't one of the usual ones."""

    schema: StructType = FACT_TRIPS
    added: dict[str, str] = field(default_factory=dict)

    def changed(self, staged: DataFrame, add: dict[str, str], drop: list[str]) -> FactModel:
        """With columns added, as SQL over the staged trip and the usual fact columns, and others removed."""
        if kept := set(drop) & {*LAYOUT_KEYS, *DEDUP_ORDER[:1]}:
            raise ValueError(f"the fact needs {sorted(kept)}")
        if unknown := set(drop) - set(self.schema.fieldNames()):
            raise ValueError(f"the fact has no {sorted(unknown)}")
        if again := set(add) & set(self.schema.fieldNames()):
            raise ValueError(f"the fact has {sorted(again)} already; a column can't change its meaning")
        types = fact_rows(staged, add).schema
        fields = [f for f in self.schema.fields if f.name not in drop] + [StructField(c, types[c].dataType) for c in add]
        return FactModel(StructType(fields), {c: e for c, e in {**self.added, **add}.items() if c not in drop})


def save_model(folder: str, staged: DataFrame, model: FactModel, version: int) -> None:
    """Add a version of the model; earlier ones stay, so a stop half-way loses nothing."""
    staged.sparkSession.createDataFrame([(version, model.schema.json(), json.dumps(model.added))], "version int, columns string, added string") \
        .coalesce(1).write.mode("append").json(folder)


def stored_model(spark, folder: str) -> tuple[FactModel, int]:
    """The latest model in ``folder`` and its version; the usual one, 0, if none was ever set."""
    try:
        row = spark.read.schema("version int, columns string, added string").json(folder).orderBy(F.desc("version")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        row = None
    return (FactModel(StructType.fromJson(json.loads(row["columns"])), json.loads(row["added"])), row["version"]) if row else (FactModel(), 0)
