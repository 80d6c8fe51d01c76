"""Whether a domain takes mail, according to stored lookup answers, and what a typo meant."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    explode,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    overlay,
    sequence,
    struct,
    when,
    xxhash64,
)

from sendledger.functions.emails import (
    normalize_address,
    extract_domain,
    email_fault,
    is_valid_email,
)
from sendledger.functions.values import zero_if_null
from sendledger.operators.joins import join_lookup
from sendledger.schema import ROW_KEY
from sendledger.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2


def deduplicate_mail_domains(mail_domains: DataFrame) -> DataFrame:
    """One ``accepts_mail`` per lower-cased name. A refusal outweighs any other answer."""
    return mail_domains.groupBy(lower("domain_name").alias("domain_name")).agg(
        bool_and("accepts_mail").alias("accepts_mail")
    )


def with_domain_status(
    rows: DataFrame, mail_domains: DataFrame, spread_by: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Add each address's ``domain_name`` and ``accepts_mail``, which is null if unknown."""
    keyed = rows.withColumn("domain_name", extract_domain())
    verdicts = deduplicate_mail_domains(mail_domains)
    return join_lookup(keyed, verdicts, ["domain_name"], "left", spread_by=spread_by)


def with_address_error(
    rows: DataFrame, mail_domains: DataFrame | None = None
) -> DataFrame:
    """Add ``address_fault``: bad syntax, or a refused domain if lookups are given; else null."""
    fault = email_fault(col("email"))
    if mail_domains is None:
        return rows.withColumn("address_fault", fault)
    refused = when(~col("accepts_mail"), "refused_domain")
    return with_domain_status(rows, mail_domains).select(
        *rows.columns, coalesce(fault, refused).alias("address_fault")
    )


def filter_deliverable(rows: DataFrame, mail_domains: DataFrame) -> DataFrame:
    """The rows whose address isn't on a domain known to refuse mail."""
    known = with_domain_status(rows, mail_domains)
    return known.filter(coalesce("accepts_mail", lit(True))).select(*rows.columns)


def domain_status() -> Column:
    """The word for a value of ``accepts_mail``."""
    accepts = col("accepts_mail")
    return when(accepts, "accepted").when(~accepts, "refused").otherwise("unknown")


def check_domains(rows: DataFrame, mail_domains: DataFrame) -> DataFrame:
    """The status of each valid address's domain. Only a refusal makes it undeliverable."""
    return with_domain_status(
        rows.filter(is_valid_email(col("email"))), mail_domains
    ).select(
        *ROW_KEY,
        "domain_name",
        domain_status().alias("domain_status"),
        coalesce("accepts_mail", lit(True)).alias("deliverable"),
    )


def suggest_domain_corrections(rows: DataFrame, mail_domains: DataFrame) -> DataFrame:
    """For each domain not known to take mail, the nearest one within two edits that does.

    Two names within two edits share a variant with at most two characters deleted from each.
    An equi-join on those variants finds every such pair without comparing all names.
    """
    usage = (
        rows.filter(is_valid_email(col("email")))
        .groupBy(normalize_address().alias("email"))
        .count()
        .groupBy(extract_domain().alias("domain_name"))
        .agg(F.sum("count").alias("row_count"), count("*").alias("address_count"))
    )
    domains = materialize(
        usage.join(deduplicate_mail_domains(mail_domains), "domain_name", "full")
    )
    is_good = col("accepts_mail").eqNullSafe(True)
    doubtful = _with_deletion_variants(
        domains.filter(~is_good & col("row_count").isNotNull())
    )
    good = _with_deletion_variants(domains.filter(is_good)).select(
        "variant",
        col("domain_name").alias("suggestion"),
        zero_if_null("row_count").alias("uses"),
    )
    distance = levenshtein("domain_name", "suggestion", MAX_EDIT_DISTANCE).cast(
        "bigint"
    )
    preference = struct("edit_distance", -col("uses"), "suggestion")
    return (
        # Materialized because a size estimate wouldn't see how the variants multiply the rows.
        join_lookup(doubtful, materialize(good), ["variant"], spread_by=["domain_name"])
        .withColumn("edit_distance", distance)
        .filter(col("edit_distance") >= 0)
        .groupBy("domain_name", "row_count", "address_count")
        .agg(F.min(preference).alias("best"))
        .select(
            "domain_name",
            "best.suggestion",
            "best.edit_distance",
            "row_count",
            "address_count",
        )
    )


def _with_deletion_variants(domains: DataFrame) -> DataFrame:
    """One row per way to delete up to ``MAX_EDITS`` characters, as the hash ``variant``."""
    name = col("domain_name")
    variants = domains.withColumns({"text": name, "cut": length(name) + 1})
    for _ in range(MAX_EDIT_DISTANCE):
        # Cuts go from right to left so that each set of them occurs once; 0 cuts nothing.
        cuts = sequence(lit(0), greatest(col("cut") - 1, lit(0)))
        variants = variants.withColumn("cut", explode(cuts))
        variants = variants.withColumn("text", _delete_char_at(col("text"), col("cut")))
    return variants.withColumn("variant", xxhash64("text")).drop("text", "cut")


def _delete_char_at(text: Column, position: Column) -> Column:
    return when(position > 0, overlay(text, lit(""), position, 1)).otherwise(text)
