"""Graph analytics on the owner-issuer filing network, including joint filers."""

from pyspark.sql import DataFrame, SparkSession

from filingworks.analytics.screens import owner_track_record
from filingworks.catalog import job
from filingworks.functions.expressions import (
    with_sql_columns,
    aliased_columns,
    non_blank,
)
from filingworks.functions.fields import parse_owner_roles
from filingworks.operators.communities import modularity_communities
from filingworks.operators.keyed import (
    first_per_key,
    skew_join,
    salted_lookup,
    collect_used_salts,
)
from filingworks.operators.page_rank import bipartite_page_rank
from filingworks.operators.pairs import generate_member_pairs, with_jaccard_overlap
from filingworks.operators.traversal import connected_components, bfs_distances
from filingworks.plans.filings import join_latest_submission
from filingworks.schemas import FILING_KEY
from filingworks.scratch import materialize
from filingworks.sources.tables import RawTables


def build_ownership_links(submissions: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the distinct ``(rptownercik, issuercik)`` pairs that appear on the same filing, materialized for reuse."""
    owner_filings = join_latest_submission(owners, submissions).where(
        non_blank("rptownercik", "issuercik")
    )
    return materialize(owner_filings.select("rptownercik", "issuercik").distinct())


def read_ownership_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ownership links from the raw tables in ``data_dir``."""
    tables = RawTables(spark, data_dir)
    return build_ownership_links(tables.submissions, tables.owners)


def _to_graph_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr("rptownercik AS node", "issuercik AS hub")


def find_shared_directors(submissions: DataFrame, owners: DataFrame) -> DataFrame:
    """Return pairs of issuers that share a director. Every generated pair is in the output, so none is wasted."""
    directors = owners.where(
        f"array_contains({parse_owner_roles('rptowner_relationship')}, 'Director')"
    )
    board_memberships = build_ownership_links(submissions, directors).withColumnRenamed(
        "issuercik", "issuer"
    )
    pairs = (
        generate_member_pairs(board_memberships, ["rptownercik"], "issuer")
        .groupBy(*aliased_columns(issuer_a="member_a", issuer_b="member_b"))
        .agg(*aliased_columns(n_shared="count(*)"))
    )
    return with_jaccard_overlap(pairs, board_memberships, "issuer")


def find_filing_groups(owners: DataFrame) -> DataFrame:
    """Return each owner's connected component of joint filers, with its lowest CIK, size and filing count.

    Each owner on a filing gets one edge to the filing's lowest owner CIK, which avoids generating all pairs.
    """
    valid_owners = owners.where(non_blank("rptownercik"))
    joint_filings = (
        valid_owners.groupBy(
            *aliased_columns(filing_hash="xxhash64(accession_number)"), *FILING_KEY
        )
        .agg(
            collect_used_salts("src_pos"),
            *aliased_columns(lowest="min(rptownercik)", highest="max(rptownercik)"),
        )
        .where("lowest < highest")
    )
    edges = salted_lookup(valid_owners, joint_filings, FILING_KEY, "src_pos")
    components = connected_components(
        edges.selectExpr("rptownercik AS a", "lowest AS b")
    )

    def with_group_cik(df: DataFrame) -> DataFrame:
        joined = skew_join(
            df,
            components.withColumnRenamed("node", "rptownercik"),
            ["rptownercik"],
            "left",
        )
        return with_sql_columns(joined, group_cik="coalesce(component, rptownercik)")

    members = with_group_cik(valid_owners.select("rptownercik").distinct())
    group_sizes = members.groupBy("group_cik").agg(
        *aliased_columns(group_size="count(*)")
    )
    owner_filings = with_group_cik(
        valid_owners.select("rptownercik", "accession_number").distinct()
    )
    filing_counts = owner_filings.groupBy("group_cik").agg(
        *aliased_columns(group_filings="count(DISTINCT accession_number)")
    )
    enriched = skew_join(
        members, group_sizes.join(filing_counts, "group_cik"), ["group_cik"]
    )
    return enriched.select("rptownercik", "group_cik", "group_size", "group_filings")


def compute_pagerank(links: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank ``score`` and degree of every owner and issuer."""
    ranks = bipartite_page_rank(_to_graph_edges(links), damping)
    return ranks.selectExpr(
        "IF(is_hub, 'issuer', 'owner') AS node_kind", "id AS cik", "n_links", "score"
    )


def compute_watchlist_distances(watchlist: DataFrame, links: DataFrame) -> DataFrame:
    """Return owners reachable from the watchlist via shared issuers, with hop count and nearest watchlist owner."""
    distances = bfs_distances(
        watchlist.selectExpr("rptownercik AS node"), _to_graph_edges(links)
    )
    return distances.selectExpr("node AS rptownercik", "hops", "nearest AS nearest_cik")


def detect_communities(links: DataFrame) -> DataFrame:
    """Assign every issuer and owner to a community, labelled by its lowest issuer CIK, with issuer and owner counts.

    Each owner is first assigned to their lowest-degree issuer, where a single link matters most.
    These groups are then merged along the owners' remaining links to increase modularity.
    """
    degrees = links.groupBy("issuercik").agg(*aliased_columns(degree="count(*)"))
    min_degree_links = first_per_key(
        skew_join(links, degrees, ["issuercik"]),
        ["rptownercik"],
        ["degree", "issuercik"],
    )
    owner_assignments = materialize(
        min_degree_links.selectExpr("rptownercik", "issuercik AS node")
    )
    edges = skew_join(links, owner_assignments, ["rptownercik"]).selectExpr(
        "node AS a", "issuercik AS b", "1L AS weight"
    )
    issuers = materialize(modularity_communities(edges))

    nodes = issuers.selectExpr(
        "'issuer' AS node_kind", "node AS cik", "community"
    ).unionByName(
        skew_join(owner_assignments, issuers, ["node"]).selectExpr(
            "'owner' AS node_kind", "rptownercik AS cik", "community"
        )
    )
    community_stats = nodes.groupBy("community").agg(
        *aliased_columns(
            community_cik="min(cik) FILTER (WHERE node_kind = 'issuer')",
            n_issuers="count_if(node_kind = 'issuer')",
            n_owners="count_if(node_kind = 'owner')",
        )
    )
    return skew_join(nodes, community_stats, ["community"]).drop("community")


@job
def board_interlocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of issuers that share directors."""
    tables = RawTables(spark, data_dir)
    return find_shared_directors(tables.submissions, tables.owners)


@job
def joint_filer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify fund families and other groups linked by joint filings, which the single-owner report omits."""
    return find_filing_groups(RawTables(spark, data_dir).owners)


@job
def ownership_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank owners and issuers by PageRank centrality in the ownership graph."""
    return compute_pagerank(read_ownership_links(spark, data_dir))


@job
def watchlist_distance(
    spark: SparkSession, data_dir: str, min_z_score: float = 2.0
) -> DataFrame:
    """Compute each owner's graph distance, via shared issuers, to the owners with the best-timed trades."""
    hit_rates = owner_track_record(spark, data_dir)
    return compute_watchlist_distances(
        hit_rates.where(hit_rates.z_score >= min_z_score),
        read_ownership_links(spark, data_dir),
    )


@job
def issuer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the ownership graph so that related companies can be reviewed together."""
    return detect_communities(read_ownership_links(spark, data_dir))
