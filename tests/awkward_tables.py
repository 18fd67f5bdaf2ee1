"""Small input tables covering nulls, ties, duplicates and boundary values.

All posts, names and malformed lines are synthetic test data.
"""

import json
import random

import zstandard

from threadloom.settings import STUDIED_COMMUNITY, EventWindow

TITLES = [
    None,
    "",
    "  padded  ",
    "the and of",
    "Protest, protesters and PROTEST",
    "protest at the bridge\nnow closed",
    "sit-in sit🙂in sit\nin",
    "back\\slash and 100% of dockers' march",
    "İstanbul ΟΔΟΣ Straße café cafe\u0301",
    "汉字 x_y 42 a b",
    "🙂" * 21,
    "harbour crane ferry harbour",
    "ferry timetable winter",
    "crane " * 500 + "lastword",
]
AUTHORS = [
    None,
    "",
    "[deleted]",
    "[Deleted]",
    "ann",
    "Ann",
    "ann ",
    "bot",
    "bot",
    "bot",
    "ｚ",
    "𝐚",
]
COMMUNITIES = [
    None,
    "",
    "Other",
    "Elsewhere",
    STUDIED_COMMUNITY,
    STUDIED_COMMUNITY,
    STUDIED_COMMUNITY.lower(),
]
TIMES = [None, -1, 0, 86_399, 86_400, 2**31 - 1, -(2**31)] + [
    bound + offset
    for bound in (EventWindow.after, EventWindow.before)
    for offset in (-1, 0, 1)
]
MISSING = object()


def submission_line(**overrides):
    """Build a JSON line whose defaults just pass the quality filter. Override a key with ``MISSING`` to omit it."""
    post = {
        "title": "t" * 21,
        "media": None,
        "score": 21,
        "num_comments": 11,
        "id": "a1",
        "author": "ann",
    }
    post |= {
        "subreddit": "Docks",
        "created_utc": 1_590_000_000,
        "upvote_ratio": 0.5,
        **overrides,
    }
    return json.dumps(
        {key: value for key, value in post.items() if value is not MISSING},
        ensure_ascii=False,
    )


def comment_line(**overrides):
    post = {
        "body": "b" * 21,
        "score": -3,
        "id": "c1",
        "parent_id": "t3_a1",
        "author": "ann",
        **overrides,
    }
    return json.dumps(
        {key: value for key, value in post.items() if value is not MISSING}
    )


def malformed_variants(line):
    """Return variants of a valid line that do not parse as exactly one JSON object."""
    with_extra_content = [
        line + "x",
        line + line,
        f"{line},{line}",
        line + "]",
        f"[{line}]",
    ]
    return [
        "",
        " ",
        "null",
        "[1]",
        line[:-1],
        line.replace('"', "'"),
        *with_extra_content,
    ]


SUBMISSION_LINES = [
    submission_line(),
    submission_line(),
    f" {submission_line(id='padded')}\r",
    *malformed_variants(submission_line()),
    *(submission_line(title=title, id=f"t{i}") for i, title in enumerate(TITLES)),
    *(submission_line(title=title) for title in ("t" * 20, 7, ["t"] * 30, MISSING)),
    *(
        submission_line(media=media)
        for media in ({}, False, "null", {"media": None}, MISSING)
    ),
    *(
        submission_line(score=score, id=f"s{score}")
        for score in (20, "22", 23.0, "24.0", "hidden", None, True, [30])
    ),
    *(submission_line(num_comments=count) for count in (10, "11", None, MISSING)),
    submission_line(score=MISSING, Score=99, crosspost={"score": 99}),
    submission_line(title="short", media=MISSING),
    submission_line(
        id=None, author=5, subreddit=MISSING, created_utc="soon", upvote_ratio="1"
    ),
    submission_line(id="p3", score=500, author=None),
    submission_line(id="p3", score=600, created_utc=1_590_000_000.0),
]
COMMENT_LINES = [
    comment_line(),
    comment_line(),
    *malformed_variants(comment_line()),
    *(comment_line(body=body) for body in [*TITLES, "b" * 20, 7, MISSING]),
    comment_line(id=MISSING, score="hidden", created_utc="1590000000"),
    comment_line(body=MISSING, Body="b" * 30),
    "line\u2028separator\x85and\rreturn",
]


def compress(content, window_log=20):
    """Compress ``content`` into a single zstd frame that declares the given window size."""
    parameters = zstandard.ZstdCompressionParameters(
        window_log=window_log, compression_level=1
    )
    stream = zstandard.ZstdCompressor(compression_params=parameters).compressobj()
    return stream.compress(content) + stream.flush()


def build_edge_case_tables():
    rng = random.Random(7)
    nums = [
        -100_001,
        -1,
        *range(0, 600, 2),
        99_999,
        100_000,
        99_999_999,
        100_000_000,
        2**40,
    ]
    submissions = [
        {
            "num": num,
            "subreddit": (
                rng.choice(COMMUNITIES)
                if rng.random() < 0.5
                else f"place{rng.randrange(90)}"
            ),
            "score": rng.choice([None, -5, 20, 21, 2**31 - 1]),
            "author": rng.choice(AUTHORS),
            "created_utc": rng.choice(TIMES),
            "title": rng.choice(TITLES),
            "id": rng.choice([None, "p3", f"p{num}", f"p{num}", f"p{num}"]),
            "num_comments": rng.choice([None, 10, 11, 11]),
            "upvote_ratio": rng.choice([None, 0.0, 0.1, 1e-7]),
        }
        for num in nums
    ]
    submissions += [{"num": 701}, {"num": 703, "title": "the of", "id": "root"}]
    labels = [
        (num, rng.choice([-1] * 8 + [0, 0, 0, 1, 2, 3, 5, 8, 9, 12]))
        for num in nums
        if num % 26
    ]
    labels += [(701, 40), (703, 41), (705, 42)]

    parents = {
        1: "t3_root",
        2: "t3_p3",
        3: "t3_nowhere",
        4: None,
        5: "t1_c5",
        6: "t1_c7",
        7: "t1_c6",
        8: "t1_c7",
    }
    parents |= {9: "root", 10: "t1_c3", 11: "t1_c2", 12: "t3_p0", 100: "t1_c1"}
    parents |= {num: f"t1_c{num - 1}" for num in range(101, 170)}
    comments = [
        {
            "num": num * 5_000,
            "id": f"c{num}",
            "parent_id": parent,
            "title": rng.choice(TITLES),
        }
        for num, parent in parents.items()
    ]
    comments += [
        {"num": 9_999_999, "id": "c1", "parent_id": "t3_p3"},
        {"num": -4, "parent_id": "t1_c169"},
    ]

    def random_vector(dim):
        return [rng.choice([-0.5, 0.0, -0.0, 0.25, 1.0]) for _ in range(dim)]

    def build_line_rows(prefix, lines):
        return [
            (f"{prefix}_2020-0{5 + i % 2}_9.zst", i * 3, line)
            for i, line in enumerate(lines)
        ]

    posts = "\n".join(SUBMISSION_LINES).encode()
    split_offset = posts.index("🙂".encode()) + 2
    archives = {
        "RS_2020-04_0.zst": compress(posts),
        "RS_2020-05_0.zst": compress(posts[:split_offset])
        + compress(b"")
        + compress(posts[split_offset:], window_log=31),
        "RS_2020-05_1.zst": compress(b""),
        "RS_2020-05 %20#2.zst": compress(b"\n"),
        "RS_2020-06_0.zst": compress(
            submission_line(id="é").encode("latin-1") + b"\n" + posts + b"\n"
        ),
        "RC_2020-06_0.zst": compress(
            "\n".join(COMMENT_LINES).encode() + b"\n\xed\xa0\x80\n\n"
        ),
    }
    return {
        "dump_files": archives.items(),
        "submission_lines": build_line_rows("RS", SUBMISSION_LINES),
        "comment_lines": build_line_rows("RC", COMMENT_LINES),
        "submissions": submissions,
        "post_comments": comments,
        "submission_topics": labels,
        "submission_vectors": [
            (num, [2.0, *(random_vector(10) if num % 3 else [0.0] * 10)])
            for num in [*nums[:230], 705]
        ],
        "comment_coords": [
            (num * 5_000, random_vector(5) if num % 3 else [1.0] * 5)
            for num in range(240)
        ],
        "comment_vectors": [
            (num * 5_000, random_vector(7) if num % 4 else [0.5] * 7)
            for num in range(10, 270)
        ],
        "search_terms": zip(
            [
                "protest",
                "protest",
                "sit_in",
                "bridge%closed",
                "k\\s",
                "dockers' m",
                ".*",
            ]
        ),
        "stop_words": [("the",), ("and",), ("of",)],
        "community_lists": [
            *[
                (name, "chosen")
                for name in (
                    STUDIED_COMMUNITY,
                    STUDIED_COMMUNITY,
                    "other",
                    "place_",
                    "",
                )
            ],
            *[
                (name, "foreign")
                for name in ("elsewhere", "elsewhere", "Other", "place1/", "place2")
            ],
        ],
    }
