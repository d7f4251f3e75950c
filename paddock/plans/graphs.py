"""Graph jobs: team lineage and the driver-constructor network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import graph, links
from paddock.plans.common import Tables
from paddock.sources import run_folder, write_table


def _lineage(t: Tables) -> DataFrame:
    return graph.valid_lineage_edges(t["constructor_lineage"], t["constructors"])


def lineage_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the lineage vertex and edge tables; return the vertices."""
    t = Tables(spark, tables_dir)
    edges = _lineage(t)
    vertices = graph.lineage_vertices(t["constructors"], edges, t["results"], t["races"])
    out = run_folder(spark, "lineage_graph")
    write_table(edges.select("src", "dst", "relationship"), f"{out}/edges")
    write_table(vertices, f"{out}/vertices")
    return spark.read.parquet(f"{out}/vertices")


def lineage_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influence of each constructor over chronology edges (reset 0.15, ten updates)."""
    t = Tables(spark, tables_dir)
    vertices = t["constructors"].select(F.col("constructorId").alias("id"))
    ranks = graph.pagerank(spark, vertices, _lineage(t), reset=0.15, max_iter=10)
    return ranks.select(F.col("id").alias("constructorId"), "rank")


def lineage_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dynasties: connected components of the lineage graph, direction ignored."""
    t = Tables(spark, tables_dir)
    vertices = t["constructors"].select(F.col("constructorId").alias("id"))
    labels = graph.connected_components(spark, vertices, _lineage(t))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("id").alias("constructorId"), "component", "component_size")


def lineage_shortest_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hops from each founding team (out-edges, no in-edges) to every successor."""
    edges = _lineage(Tables(spark, tables_dir))
    roots = edges.select(F.col("src").alias("id")).distinct().join(
        edges.select(F.col("dst").alias("id")), "id", "left_anti"
    )
    return graph.shortest_hops(spark, roots, edges).select("source", "target", F.col("hops").cast("int"))


def lineage_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All a -> b -> c team chains."""
    return graph.two_step_chains(_lineage(Tables(spark, tables_dir)))


def driver_team_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the driver-constructor network; return its edges."""
    t = Tables(spark, tables_dir)
    edges = graph.driver_team_edges(t["results"], t["races"], t["drivers"])
    out = run_folder(spark, "driver_team_graph")
    write_table(graph.driver_team_vertices(t["drivers"], t["constructors"]), f"{out}/vertices")
    write_table(edges, f"{out}/edges")
    return spark.read.parquet(f"{out}/edges")


def career_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points-weighted PageRank over the driver-constructor network."""
    t = Tables(spark, tables_dir)
    return graph.career_pagerank(spark, graph.driver_team_edges(t["results"], t["races"], t["drivers"]))


def teammate_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree and triangles per driver in the teammate graph."""
    t = Tables(spark, tables_dir)
    tri = graph.triangles_per_vertex(graph.teammate_edges(t["results"], t["races"]))
    return tri.select(F.col("id").alias("driverId"), "degree", "triangles")


def shared_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constructor pairs ranked by drivers in common."""
    t = Tables(spark, tables_dir)
    return graph.shared_drivers(t["results"], t["races"])


def lineage_routes(spark: SparkSession, tables_dir: str, first: int | None = None, second: int | None = None) -> DataFrame:
    """The shortest route between two teams in the chronology, in either direction; between every two if none are given."""
    routes = links.shortest_routes(_lineage(Tables(spark, tables_dir)), first, second)
    return routes.select("a", "b", F.col("hops").cast("int"), "route")


def _careers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return graph.driver_team_edges(t["results"], t["races"], t["drivers"])


def team_connectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each driver lies on the shortest links between constructors."""
    return links.team_connectors(_careers(spark, tables_dir))


def driver_team_leverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each constructor amplified a driver's points, from the driver's own point of view."""
    return links.team_leverage(_careers(spark, tables_dir))
