"""Builders for small test datasets. All data is synthetic, including the malformed lines."""

import random
from datetime import timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from marketweave.sources.tables import SCHEMAS
from tests.support import at, event, json_line

INPUT_TABLES = [name for name in SCHEMAS if name != "snapshot_degrees"]
DAY = 86_400

# The last two sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "é",
    "e\u0301",
    'say "hi"\t\\',
    "two\nlines",
    "x" * 3000,
    "\uff21",
    "🏠" * 20,
]
CITIES = [f"Town {number}" for number in range(9)] + [
    "town 1",
    "Town 1 ",
    None,
    *EDGE_CASE_TEXTS,
]
CATEGORIES = (
    ["House"] * 8 + ["Flat"] * 5 + ["Plot", "house", None, *EDGE_CASE_TEXTS[-2:], ""]
)
ACTIONS = (
    ["AIME"] * 8
    + ["VOUT"] * 6
    + ["ACHAT"] * 5
    + ["aime", "ACHAT ", "PROPOSE", "", None]
)
EDGE_CASE_PRICES = [0.1, 0.2, 0.0, -1.0, -100.01, 1000.1, 10.0, 9e9 + 0.07, None]
PRICES = [100.0, 100.01, 100.02, 99.99, *EDGE_CASE_PRICES]
# Some IDs are shared across entity types.
USERS = [f"u{number}" for number in range(25)] + [
    "",
    "shared",
    None,
    *EDGE_CASE_TEXTS[-2:],
]
SELLERS = [f"s{number}" for number in range(8)] + ["u1", "shared", "", None]
PRODUCTS = [f"p{number}" for number in range(22)] + [
    "shared",
    "u2",
    None,
    *EDGE_CASE_TEXTS[-2:],
]
# Offsets on, or one microsecond away from, window, session and day boundaries.
OFFSETS = [
    0,
    1e-6,
    5,
    29.999999,
    30,
    60,
    61.5,
    120,
    150,
    180,
    1800,
    3600,
    5400.000001,
    50_400,
]
DELAYS = [0, 0, 0, 0.5, 4, 9, 90, 130, 200, 700, 4000, 2 * DAY, -20]
REVIEWS = [
    ("u1", "crawler"),
    ("u1", "cleared"),
    ("u1", "like_ring"),
    ("s2", "self_dealer"),
    ("shared", "like_ring"),
    ("", "crawler"),
    (None, "crawler"),
    ("u3", None),
    ("u4", "Crawler"),
    ("u5", "cleared"),
]

MALFORMED_LINES = [
    '{"user_id": "u1"',
    "not json",
    "42",
    '"text"',
    "null",
    '{"user_id": "u1"} tail',
    "{}",
]
EDGE_CASE_FIELDS = [
    {"timestamp": "yesterday"},
    {"timestamp": "2025-02-30T10:00:00Z"},
    {"timestamp": "2025-03-29"},
    {"price": "100.5"},
    {"price": True},
    {"price": {"amount": 3}},
    {"price": 12},
    {"User_Id": "u9", "device": {"price": 1, "user_id": "u8"}},
]


def write_tables(data_dir, files=1, **tables):
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(SCHEMAS[name])
        )
        path = data_dir / f"{name}.parquet"
        if files == 1:
            pq.write_table(table, path)
            continue
        path.mkdir()
        rows_per_file = len(table) // files + 1
        for part in range(files):
            pq.write_table(
                table.slice(part * rows_per_file, rows_per_file),
                path / f"part-{part}.parquet",
            )
    return str(data_dir)


def write_edge_case_tables(data_dir, seed=7):
    """Write multi-file tables containing ties, nulls, duplicates, hot keys and edge-case text."""
    rng = random.Random(seed)
    events = _generate_events(rng)
    vertices, edges = _generate_graph_snapshot(rng)
    return write_tables(
        data_dir,
        files=3,
        interactions=events,
        landing_files=_generate_landing_files(rng, events),
        snapshot_vertices=vertices,
        snapshot_edges=edges,
        metric_updates=_generate_metric_updates(rng),
        screened_events=events[::2],
        account_reviews=[
            {
                "review_id": review_id,
                "reviewed_at": at(0),
                "account_id": account_id,
                "verdict": verdict,
            }
            for review_id, (account_id, verdict) in enumerate(REVIEWS)
        ],
    )


def _random_event(rng, **overrides):
    event_time = (
        rng.choice([0, 1, 2, 4]) * DAY + rng.choice(OFFSETS) + rng.choice(OFFSETS[:5])
    )
    fields = {
        "time": None if rng.random() < 0.03 else event_time,
        "landed": min(event_time + rng.choice(DELAYS), 4.5 * DAY),
        "file_no": rng.choice([0, 2**33, 2**40]) + rng.randrange(400),
        "user": rng.choice(USERS),
        "city": rng.choice(CITIES),
        "product": "p0" if rng.random() < 1 / 3 else rng.choice(PRODUCTS),
        "cat": rng.choice(CATEGORIES),
        "seller": rng.choice(SELLERS),
        "action": rng.choice(ACTIONS),
        "price": rng.choice(PRICES),
    }
    return event(**{**fields, **overrides})


def _generate_events(rng):
    events = [_random_event(rng) for _ in range(700)]
    chain_pairs = [(f"cu{i // 2:03d}", f"cp{(i + 1) // 2:03d}") for i in range(150)]
    isolated_pairs = [("lonely user", None), (None, "lonely product"), ("loop", "loop")]
    for user, product in chain_pairs + isolated_pairs:
        events.append(_random_event(rng, user=user, product=product, seller=None))
    events += [_random_event(rng, user="crawler") for _ in range(130)]
    events += [events[0]] * 60 + [
        {**row, "landed_at": at(4 * DAY)} for row in events[:40]
    ]
    events.append(
        event(None, None, None, None, None, None, city=None, cat=None, landed=-3 * DAY)
    )
    rng.shuffle(events)
    return events


def _generate_landing_line(rng, row):
    draw = rng.random()
    if draw < 0.08:
        return rng.choice(MALFORMED_LINES + ["", " \t", "\r"])
    if draw < 0.2:
        return json_line(row, **rng.choice(EDGE_CASE_FIELDS))
    if draw < 0.3 and row["event_time"]:
        local_time = row["event_time"].astimezone(
            timezone(timedelta(hours=-3, minutes=-30))
        )
        return json_line(row, timestamp=local_time.isoformat()) + "\r"
    return json_line(row)


def _generate_landing_files(rng, events):
    edge_case_templates = [
        "{}.tmp",
        ".{}.json",
        "_{}.json",
        "{}.json.bak",
        "{}.JSON",
        "é {}.json",
    ]
    name_templates = ["{}.json"] * 25 + edge_case_templates
    files = []
    for file_no in range(420):
        lines = [
            _generate_landing_line(rng, row)
            for row in rng.sample(events, rng.randrange(4))
        ]
        files.append(
            {
                "file_name": rng.choice(name_templates).format(f"events_{file_no}"),
                "modified_at": at(rng.choice([0, 50_399.999999, 50_400, 2 * DAY])),
                "content": "\n".join(lines) + rng.choice(["", "\n"]),
            }
        )
    files.append(
        {"file_name": "blank day.json", "modified_at": at(5 * DAY), "content": " \n"}
    )
    files.append(
        {"file_name": "broken day.json", "modified_at": at(6 * DAY), "content": "{"}
    )
    return files


def _generate_graph_snapshot(rng):
    vertex_specs = [
        ("USER", USERS, CITIES),
        ("SELLER", SELLERS, SELLERS),
        ("PRODUCT", PRODUCTS[2:], CATEGORIES),
    ]
    sampled = [
        (rng.choice(ids), vertex_type, rng.choice(labels))
        for vertex_type, ids, labels in vertex_specs
        for _ in range(55)
    ]
    extra = [
        ("island", "PRODUCT", "Flat"),
        ("p0", "PRODUCT", "House"),
        ("p0", "AGENCY", None),
    ]
    vertices = [
        dict(zip(("id", "type", "label"), row))
        for row in dict.fromkeys(sampled + extra)
    ]
    edges = [
        {
            "src": rng.choice(USERS + SELLERS + ["stranger"]),
            "dst": "p0" if rng.random() < 1 / 3 else rng.choice(PRODUCTS),
            "relationship": rng.choice(ACTIONS + ["PROPOSE"] * 6),
        }
        for _ in range(130)
    ]
    return vertices + vertices[-3:], edges + edges[:15]


def _generate_metric_updates(rng):
    updates = {}
    for _ in range(250):
        start = 30 * rng.choice([0, 1, 2, 4, 119, 120, 122])
        price = rng.choice(PRICES)
        key = {
            "batch_id": 2**33 + rng.randrange(9),
            "window_start": at(start),
            "product_cat": rng.choice(CATEGORIES),
            "action_type": rng.choice(ACTIONS),
        }
        count_columns = ("action_count", "unique_users", "active_sellers")
        counts = {name: rng.randrange(1, 9) for name in count_columns}
        values = {
            "window_end": at(start + 60),
            "avg_price": price,
            "total_value": price,
        }
        updates[tuple(key.values())] = {**key, **counts, **values}
    unique_updates = list(updates.values())
    return unique_updates + unique_updates[:60]
