"""Generators for small input tables with many invalid records, ties and boundary values.

All data, including the corrupted text, is synthetic. Values are sampled from short lists to
produce duplicate keys and skew towards a single channel or video.
"""

from __future__ import annotations

import json
from datetime import datetime
from random import Random

from tests.building import DAY, HOUR, NOW, MICROSECOND, item, make_playlist_page
from viewledger.schemas import CORE_VIDEOS

WINDOW_START = datetime(2024, 7, 3)
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)

HANDLES = ["Big"] * 5 + ["big", " Big", "Small", "小", "🎬", "￮", "Rare", "", None]
IDS = [f"video{n:06d}" for n in range(90)] + [
    *[
        "VIDEO000001",
        "video000001 ",
        "video00000\n",
        "video000001\n",
        "short",
        "bad@id#0000",
    ],
    *["", "x" * 50, "x" * 51, "🎬" * 11, "￮" * 11],
]
TITLES = [
    *[
        "Old TVs",
        "Shop displays",
        "DOLLAR challenge",
        "Kids react",
        "Crème recipe",
        "We visit",
    ],
    *[
        "$",
        "$ ",
        "Win $5",
        "please HELP",
        "Plain",
        "plain",
        'Two\nlines, "quoted" \\',
        "100%_[x]",
    ],
    *["новый выпуск", "🎬" * 200, "x" * 201, "x" * 300 + " money", "", None],
]
DURATIONS = [
    *[
        "PT4M13S",
        "PT59S",
        "PT1M",
        "PT5M",
        "PT20M",
        "PT75M",
        "PT0H135S",
        "PT007M09S",
        "PT1H",
    ],
    *[
        "PT596523H14M7S",
        "PT596523H14M8S",
        "PT" + "9" * 25 + "H",
        "PT7M12.5S",
        "PT14S3M",
        "PT",
    ],
    *["P1DT4H", " PT4M", "pt3m", "PT6M2S\n", "PT٣M", "x" * 20, "", None],
]
COUNTS = [
    0,
    0,
    1,
    1,
    2,
    5,
    10,
    100,
    101,
    200,
    1000,
    1001,
    100_000,
    2**33,
    2**53 + 1,
    -1,
    -40,
    None,
]
PUBLISH_TIMES = [
    *[NOW - days * DAY for days in (1, 1, 2, 5, 9, 20, 45, 130, 200, 220, 400, 900)],
    *[
        WINDOW_START,
        WINDOW_START + MICROSECOND,
        NOW,
        NOW + MICROSECOND,
        NOW + 40 * DAY,
        DST_GAP_TIME,
    ],
    *[datetime(2024, 1, 1), datetime(2024, 7, 1) - MICROSECOND, datetime(2024, 7, 1)],
    *[
        datetime(2005, 1, 1),
        datetime(2005, 1, 1) - MICROSECOND,
        datetime(1969, 12, 31, 23),
        None,
        None,
    ],
]
LOAD_TIMES = [
    NOW - HOUR,
    NOW - DAY,
    NOW - DAY - MICROSECOND,
    NOW - 2 * DAY,
    NOW - 2 * DAY - MICROSECOND,
    None,
]
TIMESTAMPS = [
    *[
        NOW - days * DAY - hours * HOUR
        for days in (0, 1, 2, 4, 8, 9, 17)
        for hours in (0, 3)
    ],
    *[
        NOW - 7 * DAY,
        NOW - 7 * DAY - MICROSECOND,
        NOW + DAY + 250_000 * MICROSECOND,
        DST_GAP_TIME,
    ],
]
DELAYS = [0 * HOUR, HOUR, HOUR + MICROSECOND, 3 * DAY, -1_500_000 * MICROSECOND]
GOOD_COUNTS = [
    "0",
    "7",
    "7",
    "+7",
    " 12 ",
    "-1",
    "0" * 25 + "5",
    "5000",
    str(2**40),
    None,
]
BAD_COUNTS = ["", "1,204", "12.0", "3e4", "\t7", "7\n", "٧", "+", "1 2", str(2**63)]
GOOD_DATES = [
    *[
        "2024-07-30T10:00:00Z",
        "2024-07-30",
        "2024-02-29 23:59:59",
        "2024-03-10T02:30:00-08:00",
    ],
    *["2021-11-01T04:10:29.1234569Z", "2023-05-05T00:00:00.5+02:00", "1500-03-01"],
]
BAD_DATES = [
    *[
        "2023-02-29",
        "2024-07-30T24:00:00",
        "2024-07-30T10:00:60",
        "2024-07-30T10:00",
        "2024-7-3",
    ],
    *[
        " 2024-07-30",
        "2024-07-30\n",
        "2024-07-30T10:00:00+0200",
        "0000-01-01",
        "",
        None,
    ],
]
TAGS = [
    None,
    [],
    ["Cats", " cats ", "CATS"],
    ["dogs", None, "", " "],
    ["Été", "\tcats", "dogs"],
]
KEYWORDS = [
    "$",
    "tv",
    "PLAIN",
    "ain",
    "%_[",
    "crème",
    "ВЫПУСК",
    "🎬",
    "x money",
    " ",
    "",
    None,
]
FAILED_RESPONSES = [
    (None, None),
    (None, '{"items": []}'),
    (500, '{"error": {"code": 500, "message": "Broken"}}'),
    (429, '{"error": "slow down"}'),
    (502, "<html>gateway</html>"),
    *[
        (200, body)
        for body in (None, "", '{"items": [{"id"', "[]", "null", '{"items": []} x')
    ],
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    runs = [
        {
            "run_id": run_id,
            "channel_handle": rng.choice(HANDLES),
            "started_at": rng.choice(TIMESTAMPS),
        }
        for run_id in range(70)
    ]
    return {
        "staging_videos": _videos(rng),
        "core_videos": _videos(rng),
        "video_records": _add_duplicates(
            rng, [_random_record(rng, n) for n in range(500)]
        ),
        "extract_files": [_random_file(rng, n) for n in range(90)],
        "extract_runs": runs[:-3],
        "api_responses": _add_duplicates(rng, _FakeVideoService(rng).answer(runs)),
        "title_rules": [_random_title_rule(rng, n) for n in range(25)],
        "check_rules": [_random_check_rule(rng, n) for n in range(150)],
    }


def _biased_choice(
    rng: Random, common: list, rare: list, rare_prob: float = 0.04
) -> object:
    return rng.choice(rare if rng.random() < rare_prob else common)


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * 20
    rng.shuffle(with_duplicates)
    return with_duplicates


def _videos(rng: Random) -> list[dict]:
    pools = [
        HANDLES,
        TITLES,
        PUBLISH_TIMES,
        DURATIONS,
        COUNTS,
        COUNTS,
        COUNTS,
        LOAD_TIMES,
        LOAD_TIMES,
    ]
    rows = []
    for video_id in rng.sample(IDS, 70):
        # Seed most values from the video ID so that staging and core largely match.
        video_rng = Random(video_id)
        values = [
            _biased_choice(rng, [video_rng.choice(pool)], pool, 0.15) for pool in pools
        ]
        rows.append(dict(zip(CORE_VIDEOS.names, [video_id, *values])))
    return rows


def _random_raw_fields(rng: Random) -> dict:
    fields = {
        "title": _biased_choice(rng, TITLES[:2], TITLES, 0.3),
        "published_at": _biased_choice(rng, GOOD_DATES, BAD_DATES, 0.08),
        "duration": _biased_choice(rng, DURATIONS[:1], DURATIONS, 0.3),
    }
    for name in ("id", "video_id"):
        fields[name] = _biased_choice(rng, IDS + ["hot00000000"] * 50, [None], 0.2)
    for name in (
        "views",
        "view_count",
        "likes",
        "like_count",
        "comments",
        "comment_count",
    ):
        fields[name] = _biased_choice(rng, GOOD_COUNTS + ["7"] * 20, BAD_COUNTS, 0.02)
    return fields


def _random_record(rng: Random, record_id: int) -> dict:
    extracted_at = rng.choice(TIMESTAMPS)
    snippet = {
        "tags": rng.choice(TAGS),
        "category_id": rng.choice(["1", "2", "", None]),
    }
    row = {
        "record_id": record_id,
        "extract_id": rng.randrange(4),
        "channel_handle": rng.choice(HANDLES),
        "extracted_at": extracted_at,
        "landed_at": extracted_at + rng.choice(DELAYS),
        "item_no": rng.randrange(1, 4),
        "snippet": _biased_choice(rng, [snippet], [None], 0.1),
        **_random_raw_fields(rng),
    }
    if record_id % 7 == 0:
        handle_index = rng.randrange(40)
        row.update(
            channel_handle=f"Renamed{handle_index}",
            id=f"link{handle_index + rng.randrange(2)}",
        )
    return row


def _random_file(rng: Random, file_id: int) -> dict:
    malformed_items = [
        5,
        "text",
        '{"id": "a"}',
        None,
        [],
        {},
        {"id": 7, "title": {"a": [1, True]}},
    ]
    videos = [
        _biased_choice(
            rng,
            [{**_random_raw_fields(rng), "likes": rng.choice([3, "3"])}],
            malformed_items,
        )
        for _ in range(rng.randrange(5))
    ]
    envelope = {
        "channel_handle": rng.choice(HANDLES),
        "extraction_date": "2024-08-01T00:00:00",
        "total_videos": _biased_choice(
            rng, [len(videos)], [9, "2", 2.0, None, 2**64], 0.3
        ),
        "videos": _biased_choice(rng, [videos], [None, {}, "[]"], 0.1),
    }
    text = json.dumps(
        rng.choice([envelope, envelope, videos]),
        indent=rng.choice([None, 4]),
        ensure_ascii=rng.random() < 0.5,
    )
    corrupt_texts = [
        text[:-1],
        text[: len(text) // 2],
        text + text,
        text + "]",
        "",
        "7",
        "null",
    ]
    return {
        "file_id": file_id,
        "file_name": _biased_choice(
            rng, ["a.json"], ["a.JSON", "a.json.bak", ".json", "json"], 0.3
        ),
        "modified_at": rng.choice(TIMESTAMPS),
        "content": _biased_choice(rng, [text, f"\n\t {text}\r\n"], corrupt_texts, 0.15),
    }


def _random_title_rule(rng: Random, rule_id: int) -> dict:
    return {
        "rule_id": rule_id,
        "priority": rng.choice([-1, 1, 1, 2, None]),
        "label": f"Label {rule_id % 7}",
        "keyword": rng.choice(KEYWORDS),
        "whole_title": rng.choice([True, False, False, None]),
    }


def _random_check_rule(rng: Random, check_id: int) -> dict:
    kinds = ["missing", "duplicate", "below", "above", "shorter", "longer"]
    return {
        "check_id": check_id,
        "table_name": _biased_choice(
            rng, ["core_videos", "staging_videos"], ["Core_videos"]
        ),
        "column_name": _biased_choice(rng, CORE_VIDEOS.names, ["TITLE", "1; --", ""]),
        "kind": _biased_choice(rng, kinds, ["Missing"]),
        "bound": rng.choice([-1, 0, 11, 200, 2**40, None]),
        "warn_above": rng.choice([-1, 0, 5, None]),
        "fail_above": rng.choice([0, 20, None]),
    }


class _FakeVideoService:
    """Simulate a flaky video API and record its responses for a set of extract runs."""

    def __init__(self, rng: Random):
        self.random = rng
        self.responses: list[dict] = []

    def answer(self, runs: list[dict]) -> list[dict]:
        rng = self.random
        for run in runs:
            self.run_id = run["run_id"]
            playlist_id = rng.choice(
                ["uploads", "uploads", "Uploads", f"list{self.run_id}"]
            )
            hit = {"id": {"channelId": "channel"}}
            misses = [
                [],
                [None, hit],
                [{"id": {"channelId": ""}}],
                [{"id": "channel"}],
                {},
            ]
            search_items = _biased_choice(rng, [[hit], [hit, 5]], misses, 0.1)
            self._call("search", run["channel_handle"], {"items": search_items})
            details = {"contentDetails": {"relatedPlaylists": {"uploads": playlist_id}}}
            self._call(
                "channels",
                "channel",
                {"items": _biased_choice(rng, [[details]], [[], [{}]])},
            )
            video_ids = self._pages(playlist_id)[:100]
            for start in range(0, len(video_ids), 50):
                self._videos(video_ids[start : start + 50])
            if rng.random() < 0.1:
                self._pages(rng.choice([None, "stray"]))
                self._call(
                    "videos", rng.choice([None, ",a,,a, b"]), {"items": [item("a")]}
                )
        return self.responses

    def _pages(self, playlist_id: str | None) -> list[str]:
        rng, video_ids = self.random, []
        num_pages = rng.choice([1, 1, 2, 3, 6])
        for page_no in range(1, num_pages + 1):
            ids = rng.choices([*IDS, None], k=rng.choice([0, 1, 2, 3, 3, 3, 50, 60]))
            next_token = f"t{page_no + 1}" if page_no < num_pages else None
            body = make_playlist_page(
                ids,
                _biased_choice(
                    rng, [next_token], ["", None, "t2", "t2", "start"], 0.15
                ),
            )
            page_token = (
                None
                if page_no == 1
                else _biased_choice(rng, [f"t{page_no}"], [None, ""])
            )
            self._call(
                "playlistItems",
                playlist_id,
                body,
                _biased_choice(rng, [page_no], [0, 9]),
                page_token,
            )
            video_ids += [video_id for video_id in ids if video_id is not None]
        return video_ids

    def _videos(self, video_ids: list[str]) -> None:
        edge_cases = [
            *[{key: None} for key in ("id", "snippet", "contentDetails", "statistics")],
            *[{"statistics": value} for value in ({}, [], "{}")],
            {"statistics": {"viewCount": 5, "likeCount": None}},
            {"snippet": {"title": "", "publishedAt": "soon"}},
            {
                "snippet": {
                    "title": 'Two\nlines, "quoted" 🎬',
                    "publishedAt": "2024-01-01",
                }
            },
            {"snippet": {"title": "No date", "tags": ["a", None]}},
        ]
        items = [
            _biased_choice(
                self.random,
                [item(video_id, **_biased_choice(self.random, [{}], edge_cases))],
                [None, 7],
            )
            for video_id in video_ids
            if self.random.random() < 0.9
        ]
        self._call("videos", ",".join(video_ids), {"items": items})

    def _call(
        self,
        endpoint: str,
        key: str | None,
        body: dict,
        page_no: int = 1,
        token: str | None = None,
    ) -> None:
        rng = self.random
        success = (200, json.dumps(body))
        failure = rng.choice(FAILED_RESPONSES)
        retry_scenarios = [
            [failure, success],
            [success, failure],
            [(200, "{}"), success],
            [failure] * 5,
            [],
        ]
        for status, text in _biased_choice(rng, [[success]], retry_scenarios, 0.2):
            self.responses.append(
                {
                    "response_id": len(self.responses),
                    "run_id": self.run_id,
                    "endpoint": endpoint,
                    "request_key": key,
                    "page_no": page_no,
                    "page_token": token,
                    "fetched_at": rng.choice(TIMESTAMPS),
                    "status": status,
                    "body": text,
                }
            )
