"""Synthetic edge-case tables with frequent ties, nulls, duplicates and malformed text.

Values are drawn from small pools so that nearly every tie-breaker is exercised.
"""

import json
import random
from collections.abc import Iterator
from datetime import datetime, time, timedelta, timezone
from pathlib import Path

from tests.tables import category_json, csv_text, day, make_snapshot, write_tables

TEXTS = ["", " ", "a", "A", "a ", 'say "hi", ok', "two\nlines", "end\\"]
# The NFC and NFD forms of one letter, and two characters whose code point and UTF-16 orders differ.
TEXTS += ["é", "e\N{COMBINING ACUTE ACCENT}", "～", "🌵"]
TAGS = [
    "",
    " pop",
    "pop",
    "Pop",
    "[no tags]",
    "～",
    "🌵",
    *(f"t{n}" for n in range(24)),
]
CATEGORY_IDS = ["1", "1", "1", "2", "10", "01", " 1", "99", ""]
BAD_DATES = [
    "",
    "pending",
    "24.30.02",
    "2024-03-18",
    "24.5.03",
    "24.18.03 ",
    "24.18.03\n",
]
BAD_COUNTERS = ["", "n/a", "12.7", "12K", "1,250", "9" * 21, "\t12", "١٢", "1e5"]
ODD_COUNTERS = [" 12 ", "0012", "+7", "-1", "0", "100000", "100001", "5000000000"]
MISSING_CHART_DAYS = {9, 10, *range(60, 90)}


def generate_edge_case_snapshots(rng: random.Random, num_videos: int) -> list[dict]:
    tag_pools = [rng.sample(TAGS, 11) for _ in range(4)]
    channels = [*TEXTS, *(f"channel {n}" for n in range(num_videos // 2))]
    rows = []
    for i in range(num_videos):
        # Simulate data skew: a third of all videos share one hot key.
        video_id = "hot" if i % 3 == 0 else ["", "V", "v"][i % 3] + str(i // 3)
        rows += _generate_video_history(
            "" if i == 1 else video_id, rng, rng.choice(tag_pools), channels
        )
    rows += [
        make_snapshot("undated", None, 7),
        make_snapshot(None, None),
        make_snapshot("torn record", None),
    ]
    rows += [
        make_snapshot("ancient", -8000, 5, tags="old"),
        make_snapshot(None, 400, tags="no video"),
    ]
    rows += [
        make_snapshot("no views", 200, category_id="2", channel_title="no views")
    ] * 2
    rows += rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_video_history(
    video_id: str, rng: random.Random, tag_pool: list[str], channels: list[str]
) -> list[dict]:
    def generate_tags() -> str:
        first, *others = rng.sample(tag_pool, rng.choice([1, 9, 10, 11])) + rng.choices(
            TAGS, k=1
        )
        return "|".join([first, *(f'"{tag}"' for tag in others)])

    generators = {
        "title": lambda: rng.choice(TEXTS),
        "description": lambda: rng.choice(TEXTS),
        "channel_title": lambda: rng.choice(channels),
        "category_id": lambda: rng.choice(CATEGORY_IDS),
        "tags": generate_tags,
    }
    metadata = {name: generate() for name, generate in generators.items()}
    views = rng.choice([10, 90_000, 200_000])
    first_day = rng.randrange(-20, 100)
    rows = []
    for day_offset in range(first_day, first_day + rng.choice([1, 3, 12, 12, 16])):
        views += rng.choice([0, 1000, 1000, 1000, 2000, 300_000])
        metadata.update(
            {
                name: generate()
                for name, generate in generators.items()
                if rng.random() < 0.08
            }
        )
        for _ in range(
            0 if day_offset in MISSING_CHART_DAYS else rng.choice([0, *[1] * 9, 2, 3])
        ):
            votes = {
                "likes": rng.choice([0, 10, 20, 40]),
                "dislikes": rng.choice([0, 1, 2]),
            }
            row = make_snapshot(
                video_id,
                day_offset,
                views + rng.choice([0, 0, -500]),
                **votes,
                **metadata,
            )
            rows.append(_corrupt(row, rng))
    return rows


def _corrupt(row: dict, rng: random.Random) -> dict:
    for column in row:
        if rng.random() < 0.03:
            row[column] = None
        elif rng.random() < 0.03 and column == "trending_date":
            row[column] = rng.choice(BAD_DATES)
        elif rng.random() < 0.06 and column in ("views", "likes", "dislikes"):
            row[column] = rng.choice(BAD_COUNTERS + ODD_COUNTERS)
    return row


def generate_edge_case_feed(rng: random.Random, num_videos: int) -> Iterator[dict]:
    """Yield out-of-order records with early and late arrivals, tied timestamps and redeliveries."""
    rows = generate_edge_case_snapshots(rng, num_videos)
    start = datetime.combine(day(0), time(), timezone.utc)
    for row, delivery_id in zip(rows, rng.sample(range(-50, 100_000), len(rows))):
        delay = timedelta(
            hours=rng.randrange(0, 2400, 90), microseconds=rng.choice([0, 0, -1])
        )
        row = {**row, "delivery_id": delivery_id, "received_at": start + delay}
        yield from [row] * rng.choice([1, 1, 1, 1, 2, 4])


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    exports = {"xd_videos_0.csv": csv_text([])}
    for i, market in enumerate(["xa", "xa", "xb", "xc", "xd"], start=1):
        newline = "\r\n" if i % 2 else "\n"
        trailing_line = [
            "short,24.18.03",
            f"long,24.19.03{',x' * 14}{newline}",
            newline,
        ][i % 3]
        records = csv_text(generate_edge_case_snapshots(rng, 15), end=newline)
        exports[f"{market}_videos_{i}.csv"] = records + trailing_line
    escaped_item = {"snippet": {"title": "é\n"}, "id": "2"}
    category_documents = {
        "xa": category_json(),
        "xb": json.dumps({"items": [{"id": "1", "extra": [1]}, escaped_item]}),
        "xc": category_json()[:-20],
        "xe": "<p>Try again later</p>",
        "xf": '{"items": []}',
        "xg": category_json() + " and more",
        "xh": "",
    }
    feed = list(generate_edge_case_feed(rng, 60))
    rng.shuffle(feed)
    return write_tables(
        output_dir,
        generate_edge_case_snapshots(rng, 120),
        feed,
        exports,
        category_documents,
    )
