"""Conforming, gating and curating rows of an entity, driven by its spec."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.entities import EntitySpec, entity
from quire.operators.versions import latest_version


def conform_schema(df: DataFrame, entity_name: str) -> DataFrame:
    """Project a batch onto the entity's declared columns, in declared order.

    Values pass unchanged; extra columns are dropped; a missing declared column
    or an unknown entity is an error.
    """
    spec = entity(entity_name)
    missing = [c for c in spec.column_names if c not in df.columns]
    if missing:
        raise ValueError(f"batch for {spec.name!r} lacks declared columns {missing}")
    return df.select(*spec.column_names)


def cast_to_entity(df: DataFrame, spec: EntitySpec) -> list[Column]:
    """Entity columns converted to their declared types; failed conversions give NULL."""
    return [F.col(c).try_cast(t).alias(c) for c, t in spec.columns]


def raw_gate(spec: EntitySpec) -> Column:
    """True for rows the raw layer accepts."""
    cond = F.lit(True)
    for c in spec.required:
        cond = cond & F.col(c).isNotNull()
    for check in spec.raw_checks:
        cond = cond & F.coalesce(check.passes(), F.lit(True))
    return cond


def raw_gate_reasons(spec: EntitySpec) -> Column:
    """Every failed raw-gate check of a row, in source column order."""
    reasons = [F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in spec.required]
    reasons += [F.when(~check.passes(), F.lit(check.name)) for check in spec.raw_checks]
    return F.filter(F.array(*reasons), lambda r: r.isNotNull())


def land(df: DataFrame, entity_name: str, run_time: datetime | None = None) -> DataFrame:
    """Cast a batch to the entity schema, add lineage, drop rows failing the raw gate.

    Each extract run is one ingestion: ``ingestion_timestamp`` is the row's
    ``extracted_at`` and ``ingestion_date`` its UTC date. A batch from another
    source has no such column and takes ``run_time`` instead; its columns may all
    be text. Nothing is deduplicated; repeated rows stay repeated.
    """
    spec = entity(entity_name)
    ingested = F.col("extracted_at") if run_time is None else F.lit(run_time)
    landed = df.select(
        *cast_to_entity(df, spec),
        F.lit(spec.name).alias("source_table"),
        ingested.cast("timestamp").alias("ingestion_timestamp"),
    ).withColumn("ingestion_date", F.to_date("ingestion_timestamp"))
    return landed.filter(raw_gate(spec))


def curation_rules(spec: EntitySpec) -> Column:
    cond = F.lit(True)
    for c in spec.rule_required:
        cond = cond & F.col(c).isNotNull()
    for check in spec.rule_checks:
        cond = cond & F.coalesce(check.passes(), F.lit(False))
    return cond


def newest_raw(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """Newest raw version per curation key: updated_at, then ingestion time, then tie-breakers."""
    order = ["updated_at", "ingestion_timestamp", *spec.tie_breakers]
    return latest_version(raw, spec.key, order)


def curate(raw: DataFrame, entity_name: str, run_time: datetime) -> DataFrame:
    """Build an entity's curated rows from its whole raw history.

    Deduplication runs first, then cleaning and the rules: a key whose newest
    version fails is absent, and an older version never takes its place.
    Soft-deleted rows stay.
    """
    return apply_rules(newest_raw(raw, entity(entity_name)), entity_name, run_time)


def apply_rules(newest: DataFrame, entity_name: str, run_time: datetime) -> DataFrame:
    """Clean the newest raw versions, keep those that pass the rules and add curation lineage."""
    spec, columns = entity(entity_name), newest.columns
    if spec.cleaner is not None:
        newest = spec.cleaner(newest)
    run_ts = F.lit(run_time).cast("timestamp")
    return newest.filter(curation_rules(spec)).select(
        *columns,
        F.lit(spec.name).alias("curated_entity"),
        run_ts.alias("curated_timestamp"),
        F.to_date(run_ts).alias("curated_date"),
    )
