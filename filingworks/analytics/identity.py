"""Entity resolution: find owner CIKs that may belong to the same person."""

from pyspark.sql import DataFrame, SparkSession

from filingworks.analytics.network import read_ownership_links
from filingworks.catalog import job
from filingworks.functions.expressions import (
    with_sql_columns,
    aliased_columns,
    non_blank,
)
from filingworks.operators.keyed import skew_join
from filingworks.operators.pairs import generate_member_pairs
from filingworks.plans.directories import latest_text_sql
from filingworks.scratch import materialize
from filingworks.sources.tables import RawTables


def normalize_owner_names(owners: DataFrame) -> DataFrame:
    """Return each owner's latest ``name``, uppercased and without spaces, periods or commas. Blank results are dropped."""
    latest_names = (
        owners.where(non_blank("rptownercik"))
        .groupBy("rptownercik")
        .agg(*aliased_columns(name=latest_text_sql("rptownername")))
    )
    return with_sql_columns(
        latest_names, name="upper(translate(name.text, ' .,', ''))"
    ).where(non_blank("name"))


def find_similar_owners(names: DataFrame, links: DataFrame) -> DataFrame:
    """Find pairs of owners who share an issuer and whose names have an edit distance of at most one.

    Two names are within one edit if and only if they share a pattern formed by substituting or inserting
    a single wildcard. These patterns serve as blocking keys, which avoids an all-pairs comparison of a
    large issuer's owners without missing any match. Patterns and names are joined by hash, so a long name
    adds rows without widening them, and each candidate pair is verified against the actual names.

    All joins are sort-merge joins. Spark estimates a side's size from its compressed source files, regardless
    of how many patterns each name generates, and would otherwise collect them all on the driver to broadcast them.
    """
    named_links = skew_join(links, names.hint("merge"), ["rptownercik"])
    hashed_links = materialize(
        with_sql_columns(named_links, name_id="xxhash64(name)")
    ).hint("merge")
    distinct_names = hashed_links.select("name_id", "name").distinct()
    # Even values of `edit` insert the wildcard; odd values replace a character with it.
    patterns = distinct_names.selectExpr(
        "*", "explode(sequence(0, 2 * length(name))) AS edit"
    ).selectExpr(
        "name_id",
        "xxhash64(left(name, int(edit / 2)) || ' ' || substr(name, int((edit + 1) / 2) + 1)) AS pattern",
    )
    blocking_keys = materialize(
        skew_join(
            hashed_links.select("issuercik", "name_id").distinct(),
            patterns,
            ["name_id"],
        )
    )
    candidate_pairs = (
        generate_member_pairs(
            blocking_keys.hint("merge"), ["pattern", "issuercik"], "name_id"
        )
        .drop("pattern")
        .distinct()
    )
    for side in ("a", "b"):
        side_owners = hashed_links.select("issuercik", "name_id", "name", "rptownercik")
        side_owners = side_owners.toDF(
            "issuercik", f"member_{side}", f"name_{side}", f"cik_{side}"
        )
        candidate_pairs = skew_join(
            side_owners, candidate_pairs, ["issuercik", f"member_{side}"]
        )
    fuzzy_matches = candidate_pairs.where(
        "levenshtein(name_a, name_b, 1) = 1"
    ).selectExpr(
        "least(cik_a, cik_b) AS owner_a",
        "greatest(cik_a, cik_b) AS owner_b",
        "1 AS edit_distance",
    )
    exact_matches = generate_member_pairs(
        hashed_links, ["issuercik", "name"], "rptownercik"
    ).selectExpr("member_a AS owner_a", "member_b AS owner_b", "0 AS edit_distance")
    return (
        exact_matches.unionByName(fuzzy_matches)
        .groupBy(*exact_matches.columns)
        .agg(*aliased_columns(n_shared_issuers="count(*)"))
    )


@job
def owner_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest pairs of owner CIKs that may be the same person, based on near-identical names at the same issuer."""
    return find_similar_owners(
        normalize_owner_names(RawTables(spark, data_dir).owners),
        read_ownership_links(spark, data_dir),
    )
