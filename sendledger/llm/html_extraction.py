"""Extract the main text of web pages using templates learned per host (wrapper induction)."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    isnull,
    lit,
    lower,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)

from sendledger.llm.dom import parse_page
from sendledger.llm.wrappers import SiteTemplate
from sendledger.operators.joins import join_lookup
from sendledger.shipping import ship_package
from sendledger.sources.scratch import materialize

PAGES_PER_GROUP = 64
BYTES_PER_GROUP = 8 << 20
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"


def extract_articles(
    pages: DataFrame, pages_per_cohort: int = PAGES_PER_GROUP
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each row's ``html``.

    Text blocks appear in document order, one per line, with character references decoded and
    whitespace normalized. Large hosts are salted into groups (cohorts) that each learn their own
    template, so every page is aligned without sending a whole site to one task. A page that has
    no host, or is its host's only page, is extracted using its own structure alone. Null or empty
    HTML yields empty text. Duplicate pages count once towards the template, but each gets a
    result. Empty input yields no rows.
    """
    ship_package(pages.sparkSession)
    pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        col("html").cast("string"),
    ).withColumn(
        "host", nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    )
    num_groups = greatest(
        count("*") / pages_per_cohort, F.sum(octet_length("html")) / BYTES_PER_GROUP
    )
    large_hosts = (
        pages.groupBy("host")
        .agg(ceil(num_groups).alias("cohorts"))
        .filter("cohorts > 1")
    )
    page_hash = xxhash64("page_id", "html")
    salt = when(isnull("host"), page_hash).otherwise(pmod(page_hash, "cohorts"))
    return (
        join_lookup(
            pages,
            materialize(large_hosts),
            ["host"],
            "left",
            spread_by=["page_id", "url"],
        )
        .select("page_id", "url", "html", "host", salt.alias("cohort"))
        .groupBy("host", "cohort")
        .applyInArrow(_extract_page_group, "page_id long, url string, text string")
    )


def _extract_page_group(pages: pa.Table) -> pa.Table:
    html_docs = pages["html"].fill_null("").to_pylist()
    # Sort for determinism: the template depends on page order, which a shuffle doesn't preserve.
    trees = {html: parse_page(html) for html in sorted(set(html_docs))}
    template = SiteTemplate(list(trees.values()))
    texts = pa.array(
        [template.article_of(trees[html]) for html in html_docs], pa.string()
    )
    return pages.select(["page_id", "url"]).append_column("text", texts)
