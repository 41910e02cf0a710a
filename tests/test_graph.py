"""Tests for graph operators against brute-force results on random graphs, long chains and hubs."""

import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col, input_file_name, lit

from martwright.operators.components import connected_components
from martwright.operators.distances import hop_distances
from martwright.operators.graph import (
    EdgeTable,
    NodeTable,
    PropertyGraph,
    detach_delete,
    graph_from_tables,
)
from martwright.operators.paths import find_nodes_reaching_both
from martwright.operators.ranking import random_draws
from martwright.plans.lodging import patterns, queries, questions
from martwright.plans.lodging.loading import (
    build_load_report,
    read_export,
    reload_graph,
)
from martwright.sizes import bounded_scans
from martwright.sources.warehouse import Layer
from tests.support.compare import assert_rows
from tests.support.plans import physical_plan, recording_writes, run_and_capture_writes
from tests.support.sessions import (
    NO_BROADCAST,
    NO_COALESCING,
    broadcast_threshold_conf,
    configured,
)
from tests.support.stops import expect_failure_after_writes

WASHER, DRYER = -1, -2


def create_graph(spark, nodes, edges) -> PropertyGraph:
    edge_rows = [(10**6 + i, *edge) for i, edge in enumerate(edges)]
    return PropertyGraph(
        spark.createDataFrame([(node,) for node in nodes], "element_id bigint"),
        spark.createDataFrame(
            edge_rows, "element_id bigint, src_id bigint, dst_id bigint"
        ),
    )


def reach_both(graph: PropertyGraph) -> set[int]:
    targets = [
        graph.nodes.filter(col("element_id") == target) for target in (WASHER, DRYER)
    ]
    return {
        node
        for (node,) in find_nodes_reaching_both(graph, graph.nodes, *targets).collect()
    }


def find_nodes_reaching_both_brute_force(nodes, edges) -> set[int]:
    out_edges = defaultdict(list)
    for edge_id, (src, dst) in enumerate(edges):
        if src in nodes and dst in nodes:
            out_edges[src].append((edge_id, dst))

    def find_paths(start, target):
        walks = [((), start)]
        for _ in range(3):
            walks = [
                ((*path, edge), neighbor)
                for path, end in walks
                for edge, neighbor in out_edges[end]
            ]
        return [path for path, end in walks if end == target]

    return {
        node
        for node in nodes
        if any(
            len({*a, *b}) == 6
            for a, b in product(find_paths(node, WASHER), find_paths(node, DRYER))
        )
    }


def compute_distances_brute_force(edges, sources) -> dict[int, int]:
    neighbors = defaultdict(set)
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    distances = dict.fromkeys(sources, 0)
    queue = list(sources)
    for node in queue:
        for neighbor in neighbors[node] - distances.keys():
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    return distances


def test_reaching_both_targets_requires_edge_disjoint_paths(spark):
    amenities = [(20, WASHER), (20, DRYER), (21, WASHER), (22, DRYER)]
    single_review = [(1, 10), (10, 20)]
    two_reviews = [(2, 11), (11, 20), (2, 12), (12, 20)]
    separate_listings = [(3, 13), (13, 21), (3, 14), (14, 22)]
    via_missing_node = [(4, 15), (15, 21), (4, 99), (99, 22)]
    edges = (
        amenities + single_review + two_reviews + separate_listings + via_missing_node
    )
    assert reach_both(create_graph(spark, range(DRYER, 30), edges)) == {2, 3}


def test_disjoint_paths_match_brute_force_on_random_subgraphs(spark):
    rng = random.Random(0)
    nodes = {WASHER, DRYER}
    edges = []
    for subgraph_id in range(600):
        subgraph_nodes = list(
            range(subgraph_id * 10, subgraph_id * 10 + rng.randint(2, 5))
        )
        nodes.update(node for node in subgraph_nodes if rng.random() < 0.95)
        for _ in range(rng.randint(4, 9)):
            edge = rng.choice(subgraph_nodes), rng.choice(
                [*subgraph_nodes, WASHER, DRYER]
            )
            edges += [edge] * rng.choice([1, 1, 1, 1, 2, 8])
    rng.shuffle(edges)
    expected = find_nodes_reaching_both_brute_force(nodes, edges)
    assert 50 < len(expected) < len(nodes) / 2
    assert reach_both(create_graph(spark, nodes, edges)) == expected


def test_consecutive_hubs_do_not_cause_path_explosion(spark):
    edges = [(1, 2), (2, 3), (3, WASHER), (3, DRYER)]
    graph = create_graph(spark, range(DRYER, 5), [*edges * 5000, (4, 2)])
    assert reach_both(graph) == {1}


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST], ids=["broadcast", "shuffled"])
def test_hop_distances_with_a_hub_cycles_and_two_sources(spark, settings):
    rng = random.Random(1)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(130)]
    edges += [(node, 0) for node in range(100, 180)] + [(5, 5), (179, 0)]
    graph = create_graph(spark, range(200), edges)
    with configured(spark, settings):
        distances = hop_distances(
            graph.edges, graph.nodes.filter("element_id IN (170, 199)")
        )
    assert_rows(distances, compute_distances_brute_force(edges, [170, 199]).items())


@pytest.mark.usefixtures("without_broadcast")
def test_hop_distances_from_a_hub_with_a_tail(spark):
    edges = [(0, leaf) for leaf in range(1, 100)] + [(99, 100), (99, 101), (100, 101)]
    edges += [(101, 102), (100, 102), (103, 102), (200, 201)]
    graph = create_graph(spark, [0], edges)
    distances = hop_distances(graph.edges, graph.nodes)
    assert_rows(distances, compute_distances_brute_force(edges, [0]).items())


@pytest.mark.parametrize("leaves", [0, 1], ids=["bare", "with dead ends"])
def test_hop_distances_converge_quickly_on_a_long_cycle_across_partitions(
    spark, leaves
):
    edges = spark.range(20_000).selectExpr("id AS src_id", "(id + 1) % 20000 AS dst_id")
    edges = edges.union(spark.range(20_000 * leaves).selectExpr("id", "id + 20000"))
    with configured(spark, NO_COALESCING), recording_writes():
        distances, writes = run_and_capture_writes(
            lambda: hop_distances(edges, spark.sql("SELECT 0 element_id"))
        )
    nodes = product(range(20_000), range(leaves + 1))
    assert_rows(
        distances, [(n + 20_000 * leaf, min(n, 20_000 - n) + leaf) for n, leaf in nodes]
    )
    assert len(writes) < 30


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST], ids=["broadcast", "shuffled"])
def test_hop_distances_through_trees_and_chains_of_unequal_length(spark, settings):
    rng = random.Random(4)
    edges = [(node, rng.randrange(node)) for node in range(1, 150)]
    for start in range(1000, 1200, 10):
        chain = range(start, start + rng.randrange(10))
        edges += pairwise([rng.randrange(150), *chain, rng.randrange(150)])
    edges += [*pairwise([7, 300, 301, 7]), *pairwise([400, 401, 402, 400]), (200, 201)]
    graph = create_graph(spark, [0, 149], edges)
    with configured(spark, settings):
        distances = hop_distances(graph.edges, graph.nodes)
    assert_rows(distances, compute_distances_brute_force(edges, [0, 149]).items())


def test_connected_components_of_a_chain_hub_and_random_edges_across_partitions(spark):
    rng = random.Random(2)
    boundary_ids = [2**63 - 1, -(2**63)]
    nodes = [*range(6000), *boundary_ids]
    edges = [*pairwise(range(3000)), *((3000, leaf) for leaf in range(3001, 5000))]
    edges += [
        (rng.randrange(5000, 6000), rng.randrange(5000, 6000)) for _ in range(450)
    ]
    edges += [(5999, 5999), (1, 0), tuple(boundary_ids)]

    component_ids = {}
    for node in sorted(nodes):
        if node not in component_ids:
            component_ids |= dict.fromkeys(
                compute_distances_brute_force(edges, [node]), node
            )
    sizes = Counter(component_ids.values())

    graph = create_graph(spark, nodes, edges)
    with configured(spark, NO_COALESCING):
        components = connected_components(graph.nodes, graph.edges)
    assert_rows(
        components,
        [(node, component_ids[node], sizes[component_ids[node]]) for node in nodes],
    )


def test_graph_from_tables_assigns_unique_edge_ids(spark, layer):
    people = NodeTable(
        "Person", spark.sql("SELECT 1 AS id, 'Ana' AS n"), "id", {"name": "n"}
    )
    films = NodeTable(
        "Film", spark.sql("SELECT 1 AS id, 1999 AS y"), "id", {"year": "y"}
    )
    roles = spark.createDataFrame(
        [(1, 1), (1, 1), (1, 2), (None, 1)], "person int, film int"
    )
    edge_tables = [
        EdgeTable(edge_type, roles, people, "person", films, "film")
        for edge_type in ("IN", "SAW")
    ]
    graph_from_tables([people, films], edge_tables).store(layer)

    graph = PropertyGraph.load(layer)
    expected = [
        ("Person:1", ["Person"], "Ana", None, 2, 0),
        ("Film:1", ["Film"], None, 1999, 0, 2),
    ]
    assert_rows(graph.with_degrees(), expected)
    assert graph.edges.select("element_id").distinct().count() == 2


def test_detaching_every_node_clears_the_graph(spark):
    graph = create_graph(spark, [1, 2], [(1, 2), (2, 2)]).detach(lit(True))
    assert graph.nodes.count() == graph.edges.count() == 0


@pytest.mark.parametrize("unwritten", ["edges", "nodes"])
def test_interrupted_delete_leaves_no_dangling_edges_and_can_be_retried(
    spark, layer, monkeypatch, unwritten
):
    create_graph(spark, [1, 2, 3], [(1, 2), (2, 3), (3, 1)]).store(layer)
    delete_condition = col("element_id") == 2
    original_replace = Layer.replace

    def replace_or_fail(layer, name, df):
        if name == unwritten:
            raise RuntimeError("stopped")
        return original_replace(layer, name, df)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Layer, "replace", replace_or_fail)
        detach_delete(layer, delete_condition)
    partial_graph = PropertyGraph.load(layer)
    assert_rows(
        partial_graph.without_dangling_edges().edges, partial_graph.edges.collect()
    )

    remaining = detach_delete(layer, delete_condition)
    assert_rows(remaining.nodes, [(1,), (3,)])
    assert_rows(remaining.edges.select("src_id", "dst_id"), [(3, 1)])


@pytest.mark.parametrize("finished_writes", [0, 1, 2])
def test_interrupted_reload_leaves_no_dangling_edges(spark, layer, finished_writes):
    create_graph(spark, [1, 2], [(1, 2)]).store(layer)
    export = create_graph(spark, [3, 4], [(3, 4), (4, 5)])
    with expect_failure_after_writes(finished_writes):
        reload_graph(export, layer)
    partial_graph = PropertyGraph.load(layer)
    assert_rows(
        partial_graph.without_dangling_edges().edges, partial_graph.edges.collect()
    )
    assert_rows(reload_graph(export, layer).edges.select("src_id", "dst_id"), [(3, 4)])


def test_single_host_pattern_avoids_shuffling_a_large_graph(spark, sample_dir):
    graph = read_export(spark, sample_dir)
    with configured(spark, broadcast_threshold_conf("4k")):
        cheapest_df = patterns.cheapest_listings_for_host(graph, queries.HOST_ID, k=10)
        assert "hashpartitioning" not in physical_plan(cheapest_df)
    assert_rows(
        cheapest_df, queries.graph_host_cheapest_listings(spark, sample_dir).collect()
    )


def test_reload_fully_replaces_the_previous_graph(
    spark, layer, sample_dir, awkward_dir
):
    reload_graph(read_export(spark, sample_dir), layer)
    export = read_export(spark, awkward_dir)
    reload_graph(export, layer)
    fresh_load_report = queries.graph_reload(spark, awkward_dir).collect()
    assert_rows(build_load_report(export, PropertyGraph.load(layer)), fresh_load_report)


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("known_nodes", [190, 12, 4])
def test_random_edges_match_direct_sample_of_valid_edges(spark, known_nodes):
    graph = create_graph(spark, range(known_nodes), pairwise(range(200)))
    valid_edges = graph.edges.filter(col("dst_id") < known_nodes)
    assert_rows(
        graph.random_edges(10, seed=3),
        random_draws(valid_edges, "element_id", 10, 3).collect(),
    )


def test_random_sample_returns_existing_elements_and_varies_between_runs(
    spark, awkward_dir, empty_dir
):
    graph = read_export(spark, awkward_dir, whole_rows=True).without_dangling_edges()
    sample = queries.graph_random_sample(spark, awkward_dir)
    elements = sample.drop("draw_no")
    assert_rows(
        sample.select("kind", "draw_no"), product(["node", "edge"], range(1, 11))
    )
    assert elements.exceptAll(
        graph.nodes.union(graph.edges).select(elements.columns)
    ).isEmpty()
    assert sample.collect() != queries.graph_random_sample(spark, awkward_dir).collect()
    assert queries.graph_random_sample(spark, empty_dir).isEmpty()


@pytest.fixture
def compact_export(spark, tmp_path):
    """Yield an export directory whose node IDs look small on disk but are too many to broadcast."""
    nodes = spark.range(40_000).selectExpr("id AS element_id", "'node' AS kind")
    endpoints = "id AS src_id", "id + 1 AS dst_id"
    edges = spark.range(100).selectExpr(
        "-1 - id AS element_id", "'edge' AS kind", *endpoints
    )
    export = nodes.unionByName(edges, allowMissingColumns=True)
    export.coalesce(1).write.parquet(str(tmp_path / "lodging_graph.parquet"))
    with configured(spark, broadcast_threshold_conf("64k")):
        yield str(tmp_path)


def test_random_edges_look_up_endpoints_without_joining_all_nodes(
    spark, compact_export
):
    graph = read_export(spark, compact_export)
    sampled_edges = graph.random_edges(10, seed=1)
    assert "Join" not in physical_plan(sampled_edges)
    assert_rows(
        sampled_edges, random_draws(graph.edges, "element_id", 10, seed=1).collect()
    )


def get_edge_validation_join_types(spark, query, data_dir: str) -> list[str]:
    """Return the join strategies used to validate edge endpoints in the first write that does so."""
    with recording_writes():
        _, writes = run_and_capture_writes(lambda: query(spark, data_dir))
    joins = (re.findall(r"(\w+Join) .*LeftSemi", physical_plan(df)) for df in writes)
    return next(filter(None, joins))


def test_reload_does_not_broadcast_large_id_sets(spark, compact_export):
    assert (
        get_edge_validation_join_types(spark, queries.graph_reload, compact_export)
        == ["SortMergeJoin"] * 2
    )


def test_deleting_nodes_does_not_broadcast_large_id_sets(spark, compact_export):
    joins = get_edge_validation_join_types(
        spark, queries.graph_detach_delete, compact_export
    )
    assert joins == ["SortMergeJoin"] * 2


def test_stored_questions_do_not_broadcast_large_id_sets(spark, compact_export):
    joins = get_edge_validation_join_types(
        spark, queries.graph_stored_questions, compact_export
    )
    assert joins == ["SortMergeJoin"] * 2


@pytest.mark.usefixtures("without_broadcast")
def test_edges_are_deduplicated_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr("martwright.sizes._ROWS_PER_TASK", 10)
    people = NodeTable("Person", spark.range(300), "id", {})
    links = spark.range(600).selectExpr("id % 300 AS one", "(id + 1) % 300 AS other")
    graph = graph_from_tables(
        [people], [EdgeTable("KNOWS", links, people, "one", people, "other")]
    )
    assert graph.edges.rdd.getNumPartitions() >= 60
    assert graph.edges.count() == 300


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr("martwright.sizes._ROWS_PER_TASK", 50)


def get_max_rows_per_file(df) -> int:
    return max(count for _, count in df.groupBy(input_file_name()).count().collect())


@pytest.mark.usefixtures("without_broadcast", "small_tasks")
def test_reload_validates_edges_in_bounded_partitions_despite_skew(
    spark, warehouse, layer
):
    valid_edges = [*pairwise(range(500)), *((node, 0) for node in range(500))]
    export = create_graph(spark, range(500), [*valid_edges, (1, 500), (None, 1)])
    graph = reload_graph(export.store(warehouse.layer("export")), layer)
    assert_rows(graph.edges.select("src_id", "dst_id"), valid_edges)
    assert get_max_rows_per_file(graph.edges) <= 100


@pytest.mark.usefixtures("small_tasks")
def test_bulk_delete_uses_bounded_partitions(spark, layer):
    create_graph(spark, range(900), pairwise(range(900))).store(layer)
    with recording_writes():
        remaining, writes = run_and_capture_writes(
            lambda: detach_delete(layer, col("element_id") % 3 == 0)
        )
    assert_rows(
        remaining.edges.select("src_id", "dst_id"),
        [(n, n + 1) for n in range(1, 900, 3)],
    )
    assert not any("BroadcastExchange" in physical_plan(df) for df in writes)
    assert get_max_rows_per_file(remaining.edges) <= 50


@pytest.fixture
def chain_in_many_files(spark, layer):
    """Store a chain of 1,000 nodes, with up to 25 nodes or edges per file."""
    nodes = spark.range(1000, numPartitions=40).toDF("element_id")
    endpoints = "element_id AS src_id", "element_id + 1 AS dst_id"
    edges = nodes.selectExpr("-1 - element_id AS element_id", *endpoints).filter(
        "dst_id < 1000"
    )
    return PropertyGraph(nodes, edges).store(layer)


@pytest.mark.usefixtures("without_broadcast", "small_tasks")
def test_reload_and_delete_scan_in_bounded_partitions(
    warehouse, layer, chain_in_many_files
):
    loaded = reload_graph(chain_in_many_files, warehouse.layer("copy"))
    assert get_max_rows_per_file(loaded.nodes) <= 50
    remaining = detach_delete(layer, col("element_id") == 0)
    assert get_max_rows_per_file(remaining.nodes) <= 50
    assert_rows(remaining.edges.select("src_id", "dst_id"), pairwise(range(1, 1000)))


@pytest.mark.usefixtures("without_broadcast", "small_tasks")
def test_bounded_scans_restore_spark_conf_after_failure(spark, chain_in_many_files):
    graph = chain_in_many_files
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), bounded_scans(graph.edges):
        assert graph.edges.rdd.getNumPartitions() >= 20
        outer_conf = spark.conf.getAll
        with bounded_scans(graph.nodes, graph.edges):
            assert graph.nodes.rdd.getNumPartitions() == 40
        assert spark.conf.getAll == outer_conf
        raise InterruptedError
    assert spark.conf.getAll == original_conf


@pytest.mark.usefixtures("small_tasks")
def test_matches_are_ranked_across_partitions_without_broadcasting_counts(spark, layer):
    answer_columns = (
        "id AS answer_id",
        "'key' AS answer_key",
        "'name' AS answer_name",
        "-id AS price",
    )
    matches = spark.range(900).selectExpr(
        "id % 300 subject_id", *answer_columns, "1L repeats", "1L paths"
    )
    ranked_df = questions._rank_matches(layer.replace("matches", matches), ["price"], 2)
    ranked_df = ranked_df.select("subject_id", "place", "answer_id", "match_count")
    subject_ranks = product(range(300), [1, 2])
    assert_rows(
        ranked_df, [(n, rank, n + 900 - 300 * rank, 3) for n, rank in subject_ranks]
    )
    assert "BroadcastExchange" not in physical_plan(ranked_df)
    assert ranked_df.rdd.getNumPartitions() >= 8
