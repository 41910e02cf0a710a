"""End-to-end tests for the command-line interface."""

from martwright.cli import main
from martwright.plans.app_store import documents, tables
from martwright.plans.catalog import QUERIES
from martwright.plans.movies.mart import Mart
from martwright.plans.movies.staging import ParquetInputs
from martwright.sources.warehouse import Warehouse
from martwright.streaming.app_store import AppCollection, ReviewTotals
from martwright.streaming.credits import CreditIngestor
from tests.support.compare import assert_rows


def test_list_prints_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_query_previews_or_writes_results(spark, awkward_dir, tmp_path, capsys):
    main(["query", "product_counts", awkward_dir])
    assert "plastic_count" in capsys.readouterr().out
    main(["query", "product_counts", awkward_dir, "--output", str(tmp_path / "counts")])
    assert spark.read.parquet(str(tmp_path / "counts")).first().product_count == 150


def test_documents_use_latest_record_within_and_across_loads(spark, tmp_path):
    def load_csv_files(**lines_by_table):
        for name, schema in tables.SCHEMAS.items():
            header = ",".join(f"c{i}" for i in range(schema.count(",") + 1))
            (tmp_path / f"{name}.csv").write_text(
                "\n".join([header, *lines_by_table.get(name, []), ""])
            )
        main(["store-load", str(tmp_path), warehouse_dir])

    warehouse_dir = str(tmp_path / "warehouse")
    load_csv_files(
        apps=["a,,First,,,,4.5,1", "a,,Second,,,,,", "b,,First,,,,,"],
        reviews=["a,Ana,5,"],
    )
    load_csv_files(apps=["b,,Third,,,,,"], reviews=["b,Ana,4,2020-02-29", "z,Ana,1,"])
    main(["store-documents", warehouse_dir, warehouse_dir])
    reviews = documents.open_collections(Warehouse(spark, warehouse_dir))["reviews"]
    expected = [("a", "Second"), ("b", "Third"), ("z", None)]
    assert_rows(reviews.select("app_id", "app.title"), expected)


def test_later_file_takes_precedence_regardless_of_file_size(
    spark, warehouse, tmp_path
):
    for name, schema in tables.SCHEMAS.items():
        (tmp_path / f"{name}.csv").mkdir()
        (tmp_path / f"{name}.csv" / "part-0.csv").write_text(
            "c," * schema.count(",") + "c\n"
        )
    (tmp_path / "categories.csv" / "part-1.csv").write_text("id,title\na,Old\n")
    (tmp_path / "categories.csv" / "part-2.csv").write_text(
        "id,title\na,New\n" + "b,Other\n" * 99
    )
    main(["store-load", str(tmp_path), warehouse.location])
    categories = tables.get_latest_records(warehouse.layer("store")["categories"])
    assert_rows(categories, [("a", "New"), ("b", "Other")])


def test_expired_lists_old_versions_without_deleting_them(
    spark, warehouse, layer, tmp_path, capsys
):
    for row_count in range(4):
        layer.replace("numbers", spark.range(row_count))
    main(["expired", warehouse.location, "--keep", "2"])
    versions = sorted(tmp_path.glob("warehouse/tables/numbers/*"))
    assert capsys.readouterr().out.split() == [f"file:{path}" for path in versions[:-2]]
    assert len(versions) == 4


def test_flow_and_graph_commands_publish_under_the_given_name(
    spark, empty_dir, tmp_path, capsys
):
    main(["movie-flow", empty_dir, str(tmp_path), "--name", "studio"])
    main(["graph-load", empty_dir, str(tmp_path), "--name", "studio"])
    assert "Published studio_reports.rating_by_genre" in capsys.readouterr().out
    assert spark.table("studio_reports.rating_by_genre").isEmpty()
    assert spark.table("studio_graph.nodes").isEmpty()

    # Use a different name to simulate the empty catalog of a new session.
    main(
        [
            "sql",
            str(tmp_path),
            "SELECT * FROM later_reports.rating_by_month",
            "--name",
            "later",
        ]
    )
    assert "release_month" in capsys.readouterr().out
    main(["graph-ask", str(tmp_path), "hosted_from", "Lima"])
    assert "match_count" in capsys.readouterr().out


def test_sql_can_overwrite_its_source_table(spark, warehouse, layer):
    layer.create("numbers", spark.range(3))
    statement = "SELECT id * 2 AS id FROM mine_tables.numbers WHERE id > 0"
    main(
        [
            "sql",
            warehouse.location,
            statement,
            "--name",
            "mine",
            "--store",
            "tables",
            "numbers",
        ]
    )
    assert_rows(layer["numbers"], [(2,), (4,)])


def test_store_commands_add_review_reprice_and_delete_an_app(
    spark, warehouse, tmp_path
):
    def write_records(name, first_record_no, *records):
        rows = [
            {"record_no": record_no, "file_name": file_name, **fields}
            for record_no, (file_name, fields) in enumerate(records, first_record_no)
        ]
        spark.createDataFrame(rows, tables.RECORD_SCHEMA).write.parquet(
            str(tmp_path / name)
        )
        return str(tmp_path / name)

    store = warehouse.layer("store")
    warehouse_dir = warehouse.location
    initial_df = spark.read.parquet(write_records("first", 0, ("apps", {"id": "old"})))
    tables.write_tables(tables.StoreRecords(initial_df), store)
    pricing_plan = {"id": "pro", "app_id": "new", "price": 8.0}
    apps_path = write_records(
        "offer", 10, ("apps", {"id": "new"}), ("pricing_plans", pricing_plan)
    )
    reviews_path = write_records(
        "reviews", 20, ("reviews", {"app_id": "new", "author": "Ana", "stars": 1})
    )

    main(["store-add-apps", apps_path, warehouse_dir])
    main(["store-add-reviews", reviews_path, warehouse_dir])
    main(["store-reprice", warehouse_dir, "--factor", "0.5"])
    main(["store-sort", warehouse_dir])
    assert_rows(store["pricing_plans"].select("price"), [(4.0,)])
    assert_rows(
        store["apps_by_rating"].select("id", "rating"), [("old", None), ("new", 1.0)]
    )
    main(
        [
            "store-lookup",
            warehouse_dir,
            "Ana",
            "--min-rating",
            "1",
            "--output",
            str(tmp_path / "found"),
        ]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "found")).select("record_no"), [(20,)]
    )

    main(["store-delete-apps", warehouse_dir, "--where", "rating < 2"])
    assert_rows(store["apps"].select("id"), [("old",)])
    assert store["pricing_plans"].isEmpty()


def test_partial_json_documents_are_inserted_and_removed(warehouse, tmp_path):
    lines = [
        '{"_id": "007", "brands": "", "extra": [1]}',
        '{"_id": 8, "code": 8}',
        '{"_id": "9"}',
    ]
    (tmp_path / "products.json").write_text("\n".join(lines))
    main(["products-insert", str(tmp_path / "products.json"), warehouse.location])
    main(["products-remove", warehouse.location, "--where", "product_id = '9'"])
    products = warehouse.layer("food")["products"].select(
        "product_id", "code", "brands"
    )
    assert_rows(products, [("007", None, ""), ("8", "8", None)])


def test_deleting_all_nodes_clears_the_stored_graph(awkward_dir, warehouse):
    graph = warehouse.layer("graph")
    main(["graph-load", awkward_dir, warehouse.location])
    assert not graph["edges"].isEmpty()
    main(["graph-delete", warehouse.location, "--where", "true"])
    assert graph["nodes"].isEmpty() and graph["edges"].isEmpty()


def test_store_streams_process_all_available_files(spark, awkward_dir, tmp_path):
    records = tables.StoreRecords.read(spark, awkward_dir)
    input_dir = str(tmp_path / "inbox")
    records.records.repartition(3).write.parquet(input_dir)
    main(
        [
            "stream-reviews",
            input_dir,
            str(tmp_path / "totals"),
            "--files-per-batch",
            "2",
        ]
    )
    main(["stream-apps", input_dir, str(tmp_path / "apps"), "--files-per-batch", "2"])

    totals = (
        ReviewTotals(spark, str(tmp_path / "totals"))
        .read()
        .select("app_id", "reviews_count")
    )
    assert_rows(totals, records["reviews"].groupBy("app_id").count().dropna().collect())
    apps = (
        AppCollection(spark, str(tmp_path / "apps"))
        .read()
        .drop("record_no", "version_count")
    )
    assert_rows(apps, tables.get_latest_records(records["apps"]).collect())


def test_streamed_credits_match_batch_mart_build(
    spark, awkward_dir, warehouse, tmp_path
):
    raw = ParquetInputs(spark, awkward_dir)
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "intake")
    mart = Mart(raw, warehouse.layer("mart"))
    mart.build(["title", "name_basics"])
    raw["title_principals"].repartition(3).write.parquet(input_dir)
    main(
        [
            "stream-credits",
            input_dir,
            output_dir,
            "--mart",
            warehouse.location,
            "--files-per-batch",
            "1",
        ]
    )

    accepted_df = CreditIngestor(
        spark, output_dir, mart["name_basics"], mart["title"]
    ).accepted.read()
    assert_rows(
        accepted_df.select(mart["principals"].columns), mart["principals"].collect()
    )
