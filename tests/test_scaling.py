"""Test the operators for skewed and ordered data, and the physical plans of the main queries."""

import random
import re
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from sendledger.operators.components import connected_components
from sendledger.operators.joins import join_lookup
from sendledger.operators.ordering import with_offsets, with_ranks, with_unique_ids
from sendledger.queries.catalog import QUERIES
from tests.support import collect_sorted_rows


def physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 > 0 THEN id END AS key"
    lookup_df = spark.range(0, 3000, 2).selectExpr("int(id) AS key", "-id AS value")
    return spark.range(3000).selectExpr("id", key_expr), lookup_df


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    df, lookup_df = skewed
    salted_df = join_lookup(df, lookup_df, ["key"], how, spread_by=["id"])
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_is_distributed_across_partitions(skewed):
    joined_df = join_lookup(*skewed, ["key"], "left", spread_by=["id"])
    partition_sizes_df = (
        joined_df.withColumn("task", spark_partition_id()).groupBy("task").count()
    )
    assert max(collect_sorted_rows(partition_sizes_df, "count"))[0] < 3000 / 5


@pytest.mark.usefixtures("as_if_large")
def test_offsets_accumulate_across_partitions(spark):
    shuffled_df = spark.range(500).orderBy(xxhash64("id"))
    assert collect_sorted_rows(with_offsets(shuffled_df, ["id"], col("id"))) == [
        (n, sum(range(n))) for n in range(500)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_ranks_are_consecutive_across_partitions_and_ties_without_extra_shuffle(
    spark, capsys
):
    shuffled_df = spark.range(500).orderBy(xxhash64("id")).selectExpr("id div 3 AS key")
    ranked_df = with_ranks(shuffled_df, ["key"])
    assert "Exchange" not in physical_plan(ranked_df, capsys)
    assert collect_sorted_rows(ranked_df) == [(n // 3, n) for n in range(500)]
    assert with_ranks(shuffled_df.limit(0), ["key"]).isEmpty()


def test_generated_ids_are_unique_compact_and_deterministic(spark):
    df = spark.range(20_000)
    rows_with_ids = collect_sorted_rows(with_unique_ids(df, "new_id", 2**40, ["id"]))
    id_offsets = {new_id - 2**40 for _, new_id in rows_with_ids}
    assert len(id_offsets) == 20_000
    assert 0 < min(id_offsets) <= max(id_offsets) < 30_000
    assert (
        collect_sorted_rows(with_unique_ids(df.repartition(3), "new_id", 2**40, ["id"]))
        == rows_with_ids
    )


@pytest.mark.parametrize("edges_per_task", [40, 10_000])
def test_connected_components_of_chain_star_and_ring(spark, edges_per_task):
    nodes = random.Random(1).sample(range(-(2**60), 2**60), 452)
    chain = nodes[:150]
    star = nodes[150:300]
    ring = nodes[300:450]
    pair = nodes[450:]
    edges = [
        *pairwise(chain),
        *((star[9], leaf) for leaf in star),
        *pairwise(ring * 2),
        tuple(pair),
    ]

    nodes_by_component = defaultdict(list)
    components_df = connected_components(
        spark.createDataFrame(edges, ["a", "b"]), edges_per_task
    )
    for node, component_id in collect_sorted_rows(components_df):
        nodes_by_component[component_id].append(node)

    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, [chain, star, ring, pair])
    )


def test_visitor_summary_shuffles_once_and_reads_four_columns(
    spark, sample_dir, capsys
):
    plan = physical_plan(QUERIES["visitor_summary"](spark, sample_dir), capsys)
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert (
        "struct<email:string,fecha_envio:string,fecha_open:string,fecha_click:string>"
        in plan
    )


@pytest.fixture
def plans_of(spark, odd_dir, capsys, monkeypatch, as_if_large):
    """Return a function that captures the physical plans of a query and its intermediate writes."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args):
        writer._df.explain("formatted")
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return lambda name: physical_plan(QUERIES[name](spark, odd_dir), capsys)


def count_exchanges(column, plans):
    return len(re.findall(rf"\(\d+\) Exchange\nInput .*\b{column}#", plans))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("profile_column_types", 0),
        ("check_layout", 0),
        ("accepted_rows", 1),
        ("email_errors", 1),
    ],
)
def test_lines_are_shuffled_only_for_row_numbering(plans_of, name, shuffles):
    assert count_exchanges("line_text", plans_of(name)) == shuffles


def test_unopened_streaks_shuffles_fact_table_once(plans_of):
    assert count_exchanges("id_estadistica", plans_of("unopened_streaks")) == 1


def test_precomputed_key_counts_avoid_extra_scan_in_salted_join(plans_of):
    assert (
        len(re.findall(r"Location: .*report_rows", plans_of("row_visit_bounds"))) == 2
    )


def test_household_linking_scans_twice_and_uses_numeric_join_keys(plans_of):
    plans = plans_of("link_addresses_by_ip")
    assert len(re.findall(r"Location: .*estadistica", plans)) == 2
    assert "struct<a:bigint,b:bigint>" in plans
