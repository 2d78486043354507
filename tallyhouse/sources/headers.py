"""Resolve column headers to canonical field names."""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import header_key, trimmed
from tallyhouse.sources.spellings import (
    ORDER_LEVEL,
    HEADER_ALIASES,
    UPLOAD,
    get_field_aliases,
)

# Alias tables with up to this many rows are inlined as map literals to avoid a join.
MAX_INLINE_ALIASES = 1_000

# Header normalisation applied before lookup, by profile. Other profiles require an exact match.
_NORMALISERS = {ORDER_LEVEL: trimmed, UPLOAD: header_key}


class HeaderAliases:
    """Maps file headers to fields using an alias table of any size."""

    def __init__(self, aliases: DataFrame):
        """Load ``aliases`` with columns ``header``, ``profile`` and ``field``. Conflicts use the minimum ``field``."""
        key = F.when(F.col("profile") == UPLOAD, header_key("header")).otherwise(
            F.col("header")
        )
        self._aliases = aliases.select("profile", key.alias("key"), "field").dropna()
        first_rows = self._aliases.take(MAX_INLINE_ALIASES + 1)
        self._inline = (
            sorted(first_rows, reverse=True)
            if len(first_rows) <= MAX_INLINE_ALIASES
            else None
        )

    @classmethod
    def built_in(cls, spark: SparkSession) -> "HeaderAliases":
        """Create an instance from the library's built-in aliases."""
        rows = [
            {"header": header, "profile": profile, "field": field}
            for profile, fields in HEADER_ALIASES.items()
            for field in fields
            for header in get_field_aliases(profile, field)
        ]
        return cls(spark.createDataFrame(pa.Table.from_pylist(rows)))

    def with_fields(self, files: DataFrame, **profiles: str) -> DataFrame:
        """For each ``name=profile``, add an array column mapping ``headers`` to fields, with nulls where unmatched."""
        if self._inline is not None:
            return files.withColumns(
                {name: self._looked_up(profile) for name, profile in profiles.items()}
            )
        resolved = files
        for name, profile in profiles.items():
            mappings = self._joined(files.select("headers").distinct(), profile).toDF(
                "headers", name
            )
            resolved = resolved.join(mappings, "headers", "left").withColumn(
                name, F.coalesce(name, "headers")
            )
        return resolved

    def usual_headers(self, profile: str) -> dict[str, str]:
        """Return an output header for each field, preferring an alias over the field's own name."""
        by_field = self._aliases.filter(F.col("profile") == profile).groupBy("field")
        return dict(
            by_field.agg(
                F.min_by("key", F.struct(F.col("key") == F.col("field"), "key"))
            ).collect()
        )

    def _looked_up(self, profile: str) -> Column:
        field_by_key = {
            row.key: row.field for row in self._inline if row.profile == profile
        }
        lookup = F.from_json(F.lit(json.dumps(field_by_key)), "map<string, string>")
        return F.transform(
            "headers",
            lambda header: F.try_element_at(lookup, _normalise_header(header, profile)),
        )

    def _joined(self, layouts: DataFrame, profile: str) -> DataFrame:
        lookup = (
            self._aliases.filter(F.col("profile") == profile)
            .groupBy("key")
            .agg(F.min("field").alias("field"))
        )
        header_cells = layouts.select(
            "headers", F.posexplode("headers").alias("place", "header")
        )
        matched = header_cells.join(
            lookup, _normalise_header(F.col("header"), profile) == F.col("key"), "left"
        )
        return matched.groupBy("headers").agg(
            F.sort_array(F.collect_list(F.struct("place", "field")))["field"]
        )


def has_duplicate_fields(fields: Column) -> Column:
    """Check whether multiple columns of a file map to the same field."""
    mapped_fields = F.array_compact(fields)
    return F.size(F.array_distinct(mapped_fields)) < F.size(mapped_fields)


def field_index(field: str, fields_col: str) -> Column:
    """Return the zero-based index of the first file column that maps to ``field``, or -1 if there is none."""
    return F.array_position(fields_col, field).cast("int") - 1


def _normalise_header(header: Column, profile: str) -> Column:
    return _NORMALISERS[profile](header) if profile in _NORMALISERS else header
