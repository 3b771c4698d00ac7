"""Builders for small test tables and export files. All reviews, events and models are synthetic."""

import gzip
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starlex.runtime import create_small_df
from starlex.sources.tables import REVIEW_SCHEMA, SCHEMAS
from tests.brute_force import bucket

EDGE_CASE_TEXTS = [
    "Great  Toy!",
    " lead",
    "trail  ",
    "",
    "   ",
    "\t\n",
    "a\tb\nc\x0bd\x0ce\rf",
    "no\xa0break",
    "NOT the Best, the.",
    "the and of",
    "İnce ΚΑΛΟΣ é 日本語 🙂",
    "good good toy",
    "good good toy",
    "broken toy, don't buy",
    "it's \\ 100% ${user.name} `odd`",
    "x" * 5_000,
    "awful broken " * 2_000,
    "great good " * 2_000,
    None,
]

EDGE_CASE_RATINGS = [
    "5",
    "1",
    " 4 ",
    "05",
    "4.7",
    "2",
    "3",
    "0.5",
    "10",
    "-1",
    "4,5",
    "NaN",
    "",
    None,
    "99999999999",
    "+2",
]

WORDS_BY_RATING = {
    1: ["awful", "broken", "refund"],
    2: ["poor", "flimsy", "meh"],
    3: ["fine", "okay", "average"],
    4: ["good", "solid", "nice"],
    5: ["great", "superb", "love"],
}

SYNTHETIC_REVIEW_SCHEMA = (
    "review_id bigint, product_category string, label int, review_body string"
)

HEADER = "\t".join(field.split()[0] for field in REVIEW_SCHEMA.split(", "))

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_timestamp(day, hour=0):
    return datetime(2024, 1, 1) + timedelta(days=day, hours=hour)


def make_df(spark, rows, schema):
    return create_small_df(spark, rows, schema)


def make_synthetic_reviews(count=1_200):
    rng = random.Random(7)
    filler_words = ["the", "not", "toy", "box", "", *(f"word{i}" for i in range(40))]
    rows = []
    for review_id in range(count):
        label = rng.choices(range(1, 6), weights=[2, 1, 1, 2, 4])[0]
        sentiment_words = [
            rng.choice(
                WORDS_BY_RATING[label if rng.random() < 0.85 else rng.randint(1, 5)]
            )
            for _ in range(3)
        ]
        text = " ".join(
            sentiment_words + rng.choices(filler_words, k=rng.randint(0, 6))
        )
        rows.append(
            (review_id, rng.choice(["Toys", "Toys", "Books", None]), label, text)
        )
    short_texts = [
        text for text in EDGE_CASE_TEXTS if text is not None and len(text) < 100
    ]
    return rows + [
        (count + i, "Toys", 1 + i % 5, text) for i, text in enumerate(short_texts)
    ]


def make_export_line(review_id, rating, body, headline="Title"):
    return "\t".join(
        map(
            str, [review_id, 1, 2, "Toys", rating, 0, "Y", "2023-05-06", headline, body]
        )
    )


def write_export(path, lines, header=HEADER):
    path = Path(path)
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in [header, *lines]).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


def write_table(path, table_name, rows):
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(output_dir, tables):
    for table_name, rows in tables.items():
        write_table(Path(output_dir) / f"{table_name}.parquet", table_name, rows)
    return str(output_dir)


def make_edge_case_tables():
    return {
        "product_reviews": _make_edge_case_reviews(),
        "review_feed": _make_edge_case_events(),
        "prediction_log": _make_edge_case_predictions(),
        "stop_lists": [
            *(
                ("keep_negation", word)
                for word in ["the", "THE", "and", "of", None, "the best,", "ΚΑΛΟΣ"]
            ),
            *(
                ("shop_talk", word)
                for word in ["toy", "toy", "", "${user.name}", "\\", "it's"]
            ),
            ("only_null", None),
        ],
        **_make_edge_case_models(),
    }


def _make_edge_case_reviews():
    categories = ["Toys", "toys", "", None, "Toys"]
    products = [7, 7, 7, 8, None, 9]
    rows = [
        (
            i * 3 - 6,
            1,
            products[i % 6],
            categories[i % 5],
            EDGE_CASE_RATINGS[i % 16],
            None,
            "Y",
            date(2023, 1, 1),
            None,
            text,
        )
        for i, text in enumerate(EDGE_CASE_TEXTS * 4)
    ]
    return [
        *rows,
        (2**62, None, 10, "Unrated", "five", None, None, None, None, "only junk here"),
    ]


def _make_edge_case_events():
    events = [
        # Review 0 is updated twice, and the updates arrive out of order.
        (1, 0, 7, "Toys", "1", "awful broken", make_timestamp(3), make_timestamp(3, 1)),
        (
            2,
            0,
            8,
            "Toys",
            "5",
            "great unheard-of",
            make_timestamp(2),
            make_timestamp(9),
        ),
        # Review 3 is deleted; a late-arriving older version must not restore it.
        (3, 3, 7, "Toys", "4", None, make_timestamp(4), make_timestamp(4)),
        (4, 3, 7, "Toys", "4", "good", make_timestamp(1), make_timestamp(10)),
        # Two versions with the same event time, and two with a null event time.
        (
            5,
            1000,
            7,
            "Toys",
            "2",
            "poor toy",
            make_timestamp(5, 23),
            make_timestamp(6, 23),
        ),
        (
            6,
            1000,
            9,
            "Toys",
            "4.7",
            "good toy",
            make_timestamp(5, 23),
            make_timestamp(7),
        ),
        (7, 1001, 9, None, "5", "", None, make_timestamp(7)),
        (8, 1001, 9, None, "3", "   ", None, make_timestamp(8)),
        # A rating retracted by an update to an invalid value, and a review with a null product.
        (9, 1002, 11, "Books", "5", "great", make_timestamp(6), make_timestamp(6)),
        (
            10,
            1002,
            11,
            "Books",
            "five",
            "great great",
            make_timestamp(8),
            make_timestamp(8),
        ),
        (
            11,
            1003,
            None,
            "Books",
            "1",
            "İnce  ΚΑΛΟΣ",
            make_timestamp(8),
            make_timestamp(8),
        ),
        # Review 48 has a null body in the archive; review 1004 never has a body.
        (
            12,
            48,
            7,
            "Toys",
            None,
            "now with words",
            make_timestamp(9),
            make_timestamp(9),
        ),
        (13, 1004, 7, "Toys", "5", None, make_timestamp(9), make_timestamp(11)),
    ]
    return [*events[:7], events[0], *events[7:], events[0], events[5]]


def _make_edge_case_predictions():
    nan = float("nan")
    pairs = [
        (1, 1.0),
        (1, 1.0),
        (1, 2.0),
        (2, 2.0),
        (2, 1.0),
        (3, 0.0),
        (5, 4.0),
        (4, 4.5),
        (None, 1.0),
        (5, nan),
    ]
    return [
        *(
            (i * 3, "stars_a", label, prediction, make_timestamp(i, 23))
            for i, (label, prediction) in enumerate(pairs)
        ),
        *(
            (i * 3, "stars_b", label, 1.0, make_timestamp(i % 2))
            for i, (label, _) in enumerate(pairs)
        ),
        (0, "stars_b", 1, 1.0, make_timestamp(0)),
        (0, "stars_b", 1, 5.0, make_timestamp(0)),
        (3, "stars_b", 1, None, make_timestamp(30)),
        (-999, "Stars_a", 2, 2.0, make_timestamp(1)),
        (0, "one_class", 4, 4.0, make_timestamp(2)),
        (3, "one_class", 4, 2.0, make_timestamp(2)),
        (3, "unusable", None, nan, make_timestamp(2)),
    ]


def _make_edge_case_models():
    feature_counts = {"stars_wide": 100_000, "stars_narrow": 7, "sentiment": 100_000}
    models = [
        (name, "binomial" if name == "sentiment" else "multinomial", num_features)
        for name, num_features in feature_counts.items()
    ]
    # Classes 4 and 5 of the wide model tie on a review without known terms.
    intercepts_by_model = {
        "stars_wide": [-9, 0, -1, -1, 0.5, 0.5],
        "stars_narrow": [-3, 0.1, 0.2, 0.3, 0.4, 0.7],
    }
    intercepts = [
        (name, label, float(value))
        for name, row in intercepts_by_model.items()
        for label, value in enumerate(row)
    ]
    rating_by_word = {
        "awful": 1,
        "broken": 1,
        "poor": 2,
        "": 3,
        "toy": 4,
        "good": 4,
        "great": 5,
        "é": 2,
        "unused": 5,
    }
    weights, idf = {}, {}
    for i, (word, rating) in enumerate(rating_by_word.items()):
        for name, num_features in feature_counts.items():
            feature_index = bucket(word, num_features)
            if word != "poor":
                idf[name, feature_index] = 0.0 if word == "é" else 0.5 + i / 7
            if name == "sentiment":
                weights[name, 1, feature_index] = (rating - 3.2) / 3
            else:
                weights[name, rating, feature_index] = 0.6 + i / 11
                weights[name, rating % 5 + 1, feature_index] = -0.35
    return {
        "stored_models": models,
        "stored_intercepts": [*intercepts, ("sentiment", 1, 0.0)],
        "stored_weights": [(*key, weight) for key, weight in weights.items()],
        "stored_idf": [(*key, value) for key, value in idf.items()],
    }
