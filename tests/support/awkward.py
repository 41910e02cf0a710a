"""Generate small input tables with as many edge cases as their key constraints allow.

All values, including the deliberately corrupted text, are synthetic. Cardinality is low, so ties,
name collisions, duplicates and parallel edges are common. Any optional value may be null, any
foreign key may be orphaned, and the data is skewed: a third of the rows use each domain's first value.
"""

import math
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# One word in NFC and NFD form, and two characters whose UTF-16 and code point orders differ.
UNICODE_LOOKALIKES = [
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
]
HIGH_CODE_POINT_CHARS = ["\N{FULLWIDTH TILDE}", "\N{CLAPPER BOARD}"]

TEXTS = [
    "plain",
    "Plain",
    " plain ",
    "",
    " ",
    "\\N",
    "\\",
    'say "hi"',
    '"open',
    "a,b",
    "it's",
]
TEXTS += ["#1", "tab\there", "one\ntwo", "one\r\ntwo", "end\r", 'slash\\"']
TEXTS += [*UNICODE_LOOKALIKES, *HIGH_CODE_POINT_CHARS, "null", "long " * 1000]
NAMES = [
    "Ana Bell",
    "Ana Maria Bell",
    "Ana Maria Cole",
    "Ana",
    "Ana  Bell",
    "Ana ",
    " Ana",
    "",
]
NAMES += ["Ana\N{NO-BREAK SPACE}Bell", "Éva K", "Unknown", "unknown"]
YEARS = ["2005", "1990", "1991", "2000", "2001", "\\N"]
YEARS += ["19??", " 2005", "+2005", "-5", "2005\n", ""]
YEARS += ["02010", "9" * 18, "9" * 19, "\N{ARABIC-INDIC DIGIT TWO}" * 4]
FILM_TITLES = ["Dawn", "dawn", "Dawn ", "Dusk", "Noon", "", "\\N", *UNICODE_LOOKALIKES]
PRICES = [9.5, 0.0, 5.0, 5.01, 4.0, -1.0, 1e-7, 1e300, math.inf, math.nan]

LONG_COLUMNS = """is_adult num_votes ordering release_year release_day height_in_cm record_no
    batch_no reviews_count stars last_modified_t element_id availability_365 bedrooms src_id dst_id
    c_custkey s_suppkey p_partkey o_orderkey o_custkey l_orderkey l_partkey l_suppkey"""
INT_COLUMNS = "r_regionkey n_nationkey n_regionkey c_nationkey s_nationkey l_linenumber"
TYPES = {
    **dict.fromkeys(LONG_COLUMNS.split(), pa.int64()),
    **dict.fromkeys(INT_COLUMNS.split(), pa.int32()),
    **dict.fromkeys(["average_rating", "rating", "price"], pa.float64()),
    "posted_at": pa.date32(),
    "node_labels": pa.list_(pa.string()),
}


class RandomDataGenerator(random.Random):
    def skewed(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def optional(self, values):
        return None if self.random() < 0.1 else self.skewed(values)

    def row(self, **domains) -> dict:
        return {column: self.optional(values) for column, values in domains.items()}

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + [self.skewed(rows) for _ in range(len(rows) // 5)]

    def lists(self, values) -> list[str]:
        return [",".join(self.choices(values, k=self.randint(1, 4))) for _ in range(30)]


def write_edge_case_tables(output_dir: Path, seed: int, empty: bool = False) -> str:
    """Write every input table as Parquet. If ``empty`` is set, write the schema with no rows."""
    rng = RandomDataGenerator(seed)
    for generate in (
        _generate_movie_catalog,
        _generate_regional_cinema,
        _generate_app_store,
        _generate_products,
        _generate_lodging,
        _generate_retail,
    ):
        for name, rows in generate(rng).items():
            schema = pa.schema(
                (column, TYPES.get(column, pa.string())) for column in rows[0]
            )
            rng.shuffle(rows)
            table = pa.Table.from_pylist([] if empty else rows, schema)
            pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_movie_catalog(dice: RandomDataGenerator) -> dict[str, list[dict]]:
    title_ids = [f"tt{i}" for i in range(200)] + ["TT1", "tt1 "]
    person_ids = [f"nm{i}" for i in range(40)] + ["NM1"]
    crews = dice.lists(person_ids + ["\\N", " nm1", ""])

    def sample_ids(ids: list[str], fraction: float) -> list[str]:
        return ids[:2] + [id_ for id_ in ids[2:] if dice.random() < fraction]

    def generate_composite_keys(id_column: str, count: int) -> list[dict]:
        keys = {(dice.skewed(title_ids), dice.randint(-1, 60)) for _ in range(count)}
        return [
            {id_column: title_id, "ordering": ordering}
            for title_id, ordering in sorted(keys)
        ]

    title_domains = {
        "title_type": ["short", "Short", "movie", "tvEpisode", "", "\\N"],
        "primary_title": FILM_TITLES + TEXTS,
        "original_title": TEXTS,
        "is_adult": [0, 1, 2019],
        "start_year": YEARS,
        "end_year": YEARS,
        "runtime_minutes": YEARS,
        "genres": dice.lists(["Drama", "drama", " Drama", "Short", "", "\\N", "café"]),
    }
    alias_domains = {
        "title": TEXTS,
        "region_code": [
            "FR",
            "fr",
            "US",
            "NA",
            "\\N",
            "",
            *(f"X{i}" for i in range(9)),
        ],
        "language_code": TEXTS,
        "alias_types": TEXTS,
        "alias_attributes": TEXTS,
        "is_original_title": ["0", "1", "\\N"],
    }
    categories = ["actor", "actress", "Actor", "self"]
    role_domains = {"category": categories, "job": TEXTS, "character_names": TEXTS}
    return {
        "title_basics": [
            {"tconst": id_, **dice.row(**title_domains)}
            for id_ in sample_ids(title_ids, 0.9)
        ],
        "title_crew": [
            {"tconst": id_, **dice.row(directors=crews, writers=crews + TEXTS)}
            for id_ in sample_ids(title_ids, 0.9)
        ],
        "title_ratings": [
            {
                "tconst": id_,
                "average_rating": dice.choice([1.0, 3.3, 6.1, 6.2, 7.0, 10.0]),
                "num_votes": dice.skewed([5, 0, -3, 400, 1000, 10**12]),
            }
            for id_ in sample_ids(title_ids, 0.6)
        ],
        "title_akas": dice.with_copies(
            [
                {**key, **dice.row(**alias_domains)}
                for key in generate_composite_keys("title_id", 400)
            ]
        ),
        "title_episode": [
            {
                "tconst": id_,
                "parent_tconst": dice.skewed(title_ids[:12]),
                **dice.row(season_number=YEARS, episode_number=YEARS),
            }
            for id_ in sample_ids(title_ids, 0.9)
        ],
        "title_principals": dice.with_copies(
            [
                {**key, "nconst": dice.skewed(person_ids), **dice.row(**role_domains)}
                for key in generate_composite_keys("tconst", 900)
            ]
        ),
        "name_basics": [
            {
                "nconst": id_,
                **dice.row(
                    primary_name=NAMES, birth_year=YEARS, death_year=["\\N", *YEARS]
                ),
                **dice.row(primary_profession=TEXTS, known_for_titles=TEXTS),
            }
            for id_ in sample_ids(person_ids, 0.85)
        ],
    }


def _generate_regional_cinema(dice: RandomDataGenerator) -> dict[str, list[dict]]:
    film_domains = {
        "title": FILM_TITLES[:-1] + TEXTS,
        "director": NAMES + TEXTS,
        "release_year": [
            2001,
            2000,
            1900,
            1930,
            1931,
            2020,
            2021,
            1999,
            1582,
            1,
            0,
            9999,
            10000,
        ],
        "genre": ["social", "Social", "drama"],
        "release_month": ["FEB", "JAN", "OCT", "DEC", "APR", "Jan", "SEPT", " JAN", ""],
        "release_day": [29, 1, 10, 30, 31, 0, 32, -1],
        "cast_list": dice.lists(NAMES),
    }
    performers = [
        {
            "full_name": dice.optional(NAMES + TEXTS),
            "file_name": dice.choice(["actors", "actors", "actresses", "Actors"]),
            **dice.row(height_in_cm=[170, 180, 165, 0, -1], debut_title=FILM_TITLES),
        }
        for _ in range(240)
    ]
    return {
        "regional_films": dice.with_copies(
            [dice.row(**film_domains) for _ in range(150)]
            + [dict.fromkeys(film_domains)]
        ),
        "regional_performers": dice.with_copies(performers),
    }


def _generate_app_store(dice: RandomDataGenerator) -> dict[str, list[dict]]:
    old_apps = [f"app{i}" for i in range(25)] + ["APP1", ""]
    new_apps = [f"app{i}" for i in range(20, 90)]
    categories = ["c1", "c2", "c3", "C1", "a/b", ""]
    plans = [f"plan{i}" for i in range(150)]
    domains = {
        **dict.fromkeys(["url", "developer", "developer_link", "icon"], TEXTS),
        **dict.fromkeys(["description", "feature"], TEXTS),
        "title": ["Productivity", *TEXTS],
        "rating": [5.0, *PRICES],
        "reviews_count": [50, 0, 49, 1000],
        "price": PRICES,
        "author": ["Quillo Vantry Goods", *TEXTS],
        "stars": [5, 1, 2, 0, -7],
        "posted_at": [
            date(2020, 2, 29),
            date(1, 1, 1),
            date(1582, 10, 10),
            date(9999, 12, 31),
        ],
    }
    row_counts = {
        "apps": 90,
        "categories": 14,
        "apps_categories": 120,
        "key_benefits": 60,
    }
    row_counts |= {"pricing_plans": 80, "pricing_plan_features": 120, "reviews": 300}
    rows = []
    for file_name, count in row_counts.items():
        for _ in range(count):
            batch_no = dice.choice([0, 0, 0, 1, 5, -1])
            apps = new_apps if batch_no else old_apps
            ids = {
                "categories": [*categories[:-2], "", "unused"],
                "pricing_plans": plans,
            }
            keys = dice.row(
                id=ids.get(file_name, apps),
                app_id=[*apps, "app30"],
                category_id=categories,
                pricing_plan_id=plans,
            )
            source_metadata = {"file_name": file_name, "batch_no": batch_no}
            rows.append(source_metadata | keys | dice.row(**domains))
    rows += dice.choices(rows, k=40)
    dice.shuffle(rows)
    records = [{"record_no": i, **row} for i, row in enumerate(rows, start=-5)]
    return {"store_records": records}


def _generate_products(dice: RandomDataGenerator) -> dict[str, list[dict]]:
    category_path = "Snacks, Sweet snacks, Confectioneries, Candies, Chews"
    domains = {
        "code": ["007", "7", ""],
        "product_name": TEXTS,
        "categories": [category_path, category_path.lower(), category_path + ", Soft"],
        "packaging": ["Plastic", "plastic", "Plastic,Bag"],
        "manufacturing_places": ["Austin, TX", "Austin,TX"],
        "stores": ["Halvrek Foods", "Halvrek Foods "],
        "creator": ["trial-account", "Trial-account", ""],
        "brands": ["Tuvrel Farms", "tuvrel farms", "z&z's", "Vorzik", "VORZIK", ""],
        "last_modified_t": [1601856000, 1601855999, 2**62, -1],
    }
    return {
        "food_products": [
            {"product_id": f"0{n}", **dice.row(**domains)} for n in range(150)
        ]
    }


def _generate_lodging(dice: RandomDataGenerator) -> dict[str, list[dict]]:
    node_counts = {
        "Host": 8,
        "Listing": 30,
        "User": 60,
        "Review": 110,
        "Amenity": 9,
        "Neighborhood": 9,
    }
    unused_ids = dice.sample(range(-500, 5000), 2000) + [2**63 - 1, -(2**63)]
    ids = {
        label: [unused_ids.pop() for _ in range(size)]
        for label, size in node_counts.items()
    }
    all_ids = [id_ for node_ids in ids.values() for id_ in node_ids] + [
        unused_ids.pop(),
        None,
    ]
    keys = {"Host": "5000000001", "Listing": "7000000001"}
    names = {
        "Amenity": ["Washer", "Dryer"],
        "Neighborhood": ["Clarksville", "Clarksville"],
    }

    elements = []
    for label, node_ids in ids.items():
        for position, id_ in enumerate(node_ids):
            labels = [[label]] * 9
            labels += [
                [label, "User"],
                ["Host", label, None, label],
                [],
                [label.lower()],
            ]
            node = dice.row(
                node_labels=labels,
                node_key=TEXTS + list(keys.values()),
                node_name=names.get(label, []) + NAMES,
                host_location=["Austin, Texas, United States", "Austin"],
                property_type=TEXTS,
                price=PRICES,
                availability_365=[365, 0, 1],
                bedrooms=[3, 2],
            )
            if position == 0:
                node |= {"node_labels": [label], "node_key": keys.get(label)}
            if position < len(names.get(label, [])):
                node |= {"node_labels": [label], "node_name": names[label][position]}
            null_edge_fields = {"src_id": None, "dst_id": None, "edge_type": None}
            elements.append(
                {"element_id": id_, "kind": "node", **node, **null_edge_fields}
            )

    edge_specs = [
        (ids["Host"], ["HOSTS"], ids["Listing"], 30),
        (ids["User"], ["WROTE"], ids["Review"], 110),
        (ids["Review"], ["REVIEWS"], ids["Listing"], 110),
        (ids["Listing"], ["HAS"], ids["Amenity"], 110),
        (ids["Listing"], ["IN_NEIGHBORHOOD"], ids["Neighborhood"], 50),
        (
            all_ids[::-1],
            ["hosts", "HOSTS", "WROTE", "REVIEWS", "HAS"],
            all_ids[-2::-1],
            90,
        ),
    ]
    for sources, edge_types, targets, count in edge_specs:
        for _ in range(count):
            edge = {"src_id": dice.skewed(sources), "dst_id": dice.skewed(targets)}
            kind = "edge" if dice.random() < 0.98 else "Edge"
            edge |= dice.row(edge_type=edge_types)
            elements.append({"element_id": unused_ids.pop(), "kind": kind, **edge})
    return {"lodging_graph": elements}


def _generate_retail(dice: RandomDataGenerator) -> dict[str, list[dict]]:
    nation_keys = range(12)
    lineitem_domains = {
        "l_linenumber": [1, 2],
        "l_partkey": range(12),
        "l_suppkey": range(6),
    }
    return {
        "region": [
            {"r_regionkey": 0, "r_name": "AMERICA"},
            {"r_regionkey": 1, "r_name": "ASIA"},
        ],
        "nation": [
            {"n_nationkey": key, "n_name": f"NATION_{key}", "n_regionkey": key // 4}
            for key in range(10)
        ],
        "customer": [
            {
                "c_custkey": key,
                **dice.row(c_name=NAMES, c_nationkey=nation_keys, c_mktsegment=TEXTS),
            }
            for key in range(-3, 20)
        ],
        "supplier": [
            {"s_suppkey": key, **dice.row(s_nationkey=nation_keys)} for key in range(5)
        ],
        "part": [{"p_partkey": key} for key in range(10)],
        "orders": [
            {
                "o_orderkey": key,
                **dice.row(o_custkey=range(25), o_orderstatus=["O", "F", "o"]),
            }
            for key in range(60)
        ],
        "lineitem": [
            {"l_orderkey": dice.skewed(range(70)), **dice.row(**lineitem_domains)}
            for _ in range(120)
        ],
    }
