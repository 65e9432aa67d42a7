"""Generate a small forum dataset. All names, messages, pages and malformed lines are synthetic.

Values are sampled from short lists of edge cases, so ties, nulls and duplicates are common. The
data is skewed: one topic, one author and one page each account for a third of the rows. Time gaps
fall exactly on the jobs' thresholds or one microsecond to either side, and timestamps span the
hour skipped by the daylight saving transition in Paris.
"""

import json
from collections.abc import Iterator
from datetime import datetime, timedelta
from html import escape
from random import Random

from postfeed.functions.clock import MONTHS
from postfeed.functions.urls import FORUM_URL, STICKER_PREFIX
from postfeed.plans.archive.search import DEFAULT_NICKNAME

_DST_GAP_TIME = datetime(2024, 3, 31, 2, 10)
_MICROSECOND = timedelta(microseconds=1)

# U+FF5E sorts before the emoji by code point, but after it by UTF-16 code unit.
_EDGE_CASE_TEXTS = [None, "", " ", "é", "é", "～", "😀", "null", "a'b\"c<&>\\"]
_AUTHORS = (
    [DEFAULT_NICKNAME] * 14
    + [DEFAULT_NICKNAME + " ", DEFAULT_NICKNAME.upper(), *_EDGE_CASE_TEXTS]
    + [f"user{number}" for number in range(17)]
)
_TITLES = ["Buvette"] * 8 + ["buvette", " Buvette ", *_EDGE_CASE_TEXTS[1:], *"ABCDEF"]
_WORDS = (
    "abcd abcde Abcde abcde, élève 😀😀 😀😀a 😀😀😀 ～～～～～ ～～～～ tab\there new\nline no\xa0break"
    " line end Plumzard plumzards QUAND, quand́ l'quand quand_plumzard  le"
).split(" ")
_WHOLE_MESSAGES = [None, "", " ", "   ", " abcde  ", *["pasted again"] * 8]
_HOSTED_STICKERS = [f"{STICKER_PREFIX}/{name}.png" for name in ["～", "😀", *range(20)]]
_OTHER_IMAGES = [
    None,
    "",
    "/smileys/1.gif",
    "https://",
    STICKER_PREFIX,
    STICKER_PREFIX + ".example.org/1.png",
    STICKER_PREFIX + ":8080/1.png",
    STICKER_PREFIX.upper() + "/1.png",
    STICKER_PREFIX.replace("https", "http") + "/1.png",
]
_UNPARSEABLE_TIMES = [
    None,
    "",
    "14:03:22",
    "hier à 14:03:22",
    "30 février 2024 à 14:03:22",
    "05 Mars 2024 à 14:03:22",
    "05 mars 2024 à 25:03:22",
]
_INVALID_LINES = [
    "",
    " \t",
    "null",
    "42",
    "[]",
    "plain text",
    '{"id": "5"',
    '{"id": "5"}{"id": "6"}',
    '{"id": "5", "stickers": "x"}',
    '{"id": "x5"}',
    '{"id": null}',
    '{"id": -5}',
    '{"meta": {"id": "5"}}',
]


def generate_forum_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all eight tables, in random order."""
    random = Random(seed)
    tables = {
        "forum_posts": list(_generate_archive_posts(random)),
        "feed_lines": list(_generate_feed_lines(random)),
        "topic_polls": list(_generate_polls(random)),
        "topic_pages": list(_generate_topic_pages(random)),
        "listing_pages": list(_generate_listings(random)),
        "bookmarks": [
            {"topic": topic, "last_id": last_id}
            for topic, last_id in [
                ("Buvette", 30),
                ("", 10**17),
                ("A", 0),
                ("never polled", 7),
            ]
        ],
        "saved_counts": [
            {"kind": "author", "item": None, "n": 2**31 - 1},
            {"kind": "topic", "item": "", "n": 3},
            {"kind": "word", "item": "abcde", "n": 5},
            {"kind": "word", "item": "never again", "n": 1},
            {"kind": "retired kind", "item": None, "n": 2},
        ],
        "watched_authors": [
            {"auteur": author, "added_at": _DST_GAP_TIME + timedelta(days=days)}
            for author in ["user1", "user1", "", None, "😀", "USER2", "never posts"]
            for days in (random.randint(-9, 2), 3)
        ],
    }
    for rows in tables.values():
        random.shuffle(rows)
    return tables


def _generate_timestamps(
    random: Random, count: int, gap_weights: dict[int, int]
) -> list[datetime]:
    """Generate non-decreasing timestamps, sampling gaps in seconds with the given weights."""
    times = [_DST_GAP_TIME]
    for seconds in random.choices(
        list(gap_weights), list(gap_weights.values()), k=count - 1
    ):
        jitter_us = random.choice([0] * 10 + [-1, 1]) if seconds else 0
        times.append(times[-1] + timedelta(seconds=seconds) + jitter_us * _MICROSECOND)
    return [time - (times[count // 2] - _DST_GAP_TIME) for time in times]


def _generate_arrival_times(random: Random, count: int) -> list[datetime]:
    gap_weights = {
        0: 30,
        3: 20,
        60: 10,
        300: 20,
        600: 10,
        1800: 5,
        3600: 3,
        86400: 2,
        3 * 86400: 1,
    }
    return _generate_timestamps(random, count, gap_weights)


def _generate_fetches(
    random: Random, count: int
) -> Iterator[tuple[int, int, datetime]]:
    """Generate (step, fetch ID, timestamp) tuples. IDs are not in chronological order."""
    times = _generate_timestamps(random, count, {0: 5, 60: 3, 300: 2})
    return zip(range(count), random.sample(range(10 * count), count), times)


def _generate_message(random: Random) -> str | None:
    if random.random() < 0.4:
        return random.choice(_WHOLE_MESSAGES)
    return " ".join(random.choices(_WORDS, k=random.randint(1, 8)))


def _generate_stickers(random: Random) -> list | None:
    if random.random() < 0.1:
        return None
    return random.choices(
        _HOSTED_STICKERS + _HOSTED_STICKERS[:3] * 4 + _OTHER_IMAGES,
        k=random.choice([0, 1, 2, 7]),
    )


def _generate_post(random: Random, post_id: int, received_at: datetime) -> dict:
    posted_at = received_at - timedelta(
        seconds=random.choice([-5, 0, 2, 600, 601, 4200, 90000])
    )
    display_time = (
        f"{posted_at:%d} {MONTHS[posted_at.month - 1]} {posted_at:%Y à %H:%M:%S}"
    )
    return {
        "id": post_id,
        "hour": random.choice(
            [display_time] * 20 + [f"\n  {display_time}\t"] * 3 + _UNPARSEABLE_TIMES
        ),
        "topic": random.choice([None, *_TITLES]),
        "auteur": random.choice(_AUTHORS),
        "message": _generate_message(random),
        "stickers": _generate_stickers(random),
    }


def _generate_archive_posts(random: Random) -> Iterator[dict]:
    rows_by_key = {}
    for step, time in enumerate(_generate_arrival_times(random, 700)):
        post_id = random.choice(
            [2**40 + step] * 6 + [2**40 + random.randint(0, step), 7]
        )
        post = _generate_post(random, post_id, time)
        if step % 100 < 20:
            post |= {"auteur": DEFAULT_NICKNAME, "message": "pasted again"}
        if step % 200 == 50:
            rare_stickers = [
                f"{STICKER_PREFIX}/wall-{step}-{n}.png" for n in range(70 + step // 10)
            ]
            post["stickers"] = random.sample(_HOSTED_STICKERS, 6) + rare_stickers
        row = rows_by_key.setdefault((post_id, time), {**post, "received_at": time})
        yield from [row] * random.choice([1] * 9 + [3])


def _generate_feed_lines(random: Random) -> Iterator[dict]:
    line_ids = random.sample(range(5000), 500)
    for step, time in enumerate(_generate_arrival_times(random, len(line_ids))):
        post = _generate_post(
            random, random.choice([2**40 + 2 * step, 2**40 + step // 3, 7]), time
        )
        post["id"] = random.choice([post["id"], str(post["id"]), f"{post['id']:018}"])
        fields = [
            item for item in post.items() if item[0] == "id" or random.random() < 0.95
        ]
        fields.append(("meta", {"id": "0", "auteur": DEFAULT_NICKNAME}))
        random.shuffle(fields)
        line = json.dumps(dict(fields), ensure_ascii=random.random() < 0.3)
        if random.random() < 0.12:
            line = random.choice([*_INVALID_LINES, line[:-1], line[5:], line + line])
        yield {"line_id": line_ids[step], "received_at": time, "line": line}


def _path(random: Random) -> str:
    thread = random.choice([1] * 8 + [*range(2, 16), "9" * 19, "x"])
    page = 1 if thread == 1 else random.choice([1, 1, 1, 2, 5, "x"])
    return f"/forums/t-{thread}-{page}-t-77-slug.htm"


def _generate_entry_ids(random: Random, step: int) -> list[int | None]:
    """Generate a page's post IDs: mostly ascending, occasionally null or out of order."""
    ids = sorted(
        random.choices(
            range(max(step - 12, 0), step + 4), k=random.choice([0, 1, 3, 6])
        )
    )
    if random.random() < 0.2:
        random.shuffle(ids)
    return [None if random.random() < 0.15 else post_id for post_id in ids]


def _generate_polls(random: Random) -> Iterator[dict]:
    for step, poll_id, time in _generate_fetches(random, 300):
        path = _path(random)
        topic = random.choice(_TITLES)
        if step % 10 == 0:
            # Add threads that are connected only through a chain of title changes.
            path = f"/forums/t-{900 - step // 20}-1-slug.htm"
            topic = f"chain {(step + 10) // 20}"
        yield {
            "poll_id": poll_id,
            "polled_at": time,
            "url": FORUM_URL + path,
            "topic": topic,
            "post_ids": _generate_entry_ids(random, step),
        }


def _generate_image_tag(random: Random) -> str:
    url = random.choice(_HOSTED_STICKERS)
    common_tags = [
        '<img src="/mini.png" alt="{}">',
        "<IMG ALT=':>' SRC='{}' />",
        "<img alt={}>",
    ]
    edge_case_tags = ['<img alt="" src="">', '<img src="/x.png">', '<img alt=":)">']
    return random.choice(common_tags * 8 + edge_case_tags).format(url)


def _generate_post_block(random: Random, post_id: int | None) -> str:
    def maybe_corrupt(fragment: str, *invalid_variants: str) -> str:
        return (
            fragment
            if random.random() < 0.93
            else random.choice(["", *invalid_variants])
        )

    text = escape(_generate_message(random) or "")
    quote = f"<blockquote><p>quoted words</p><blockquote>{_generate_image_tag(random)}</blockquote></blockquote>"
    fragments = [
        f"<p>{text}</p>",
        f"<p>un <b>{text}</b><br>&#233;t&eacute;&nbsp;1 < 2 {_generate_image_tag(random)}</p>",
        "<p>half<!-- <p>hidden</p> -->word</p></b>",
        f"<div><p>nested {_generate_image_tag(random)}</p></div>",
        quote,
    ]
    body = "".join(random.choices(fragments, k=random.randint(0, 3)))
    nickname = random.choice(_AUTHORS)
    avatar = (
        "<img src='/a'>"
        if nickname is None
        else f'<img alt="{escape(nickname)}" src="/a">'
    )
    invalid_ids = ["", 'data-id="pub-7"', 'data-id="٣"', f'data-id="{"1" * 19}"']
    data_id = random.choice(invalid_ids) if post_id is None else f"data-id='{post_id}'"
    return (
        f'<div {data_id} class="{maybe_corrupt("bloc-message-forum mx-2 mx-lg-0", "bloc-message-forum")}">'
        + maybe_corrupt(avatar)
        + maybe_corrupt(
            '<div class="bloc-date-msg"><a><span> 10:0<i>0</i></span></a><span>edited</span></div>',
            '<div class="bloc-date-msg">10:00</div>',
        )
        + maybe_corrupt(f'<div class="txt-msg text-enrichi-forum">{body}</div>')
        + random.choice(
            [
                "",
                f'<div class="signature"><p>signed {_generate_image_tag(random)}</p></div>',
            ]
        )
        + "</div>\n"
    )


def _generate_html_document(random: Random, body: str, decoy: str) -> str | None:
    page = f"<!DOCTYPE html><html><script>var s = `{decoy}`;</script><!-- {decoy} --><body>{body}"
    truncated = page[: page.rfind("<", 0, len(page) - len(body) // 3)]
    return random.choice(
        [page + "</body></html>"] * 15 + [None, "", "<h1>503</h1>", truncated]
    )


def _generate_topic_pages(random: Random) -> Iterator[dict]:
    for step, fetch_id, time in _generate_fetches(random, 200):
        title = f'<h2><span id="bloc-title-forum">{escape(random.choice(_TITLES))}</span></h2>'
        blocks = "".join(
            _generate_post_block(random, post_id)
            for post_id in _generate_entry_ids(random, step)
        )
        html = _generate_html_document(
            random,
            title + blocks,
            decoy=_generate_post_block(random, 10**9).replace("-->", ""),
        )
        url = FORUM_URL + _path(random)
        yield {"fetch_id": fetch_id, "fetched_at": time, "url": url, "html": html}


def _generate_listings(random: Random) -> Iterator[dict]:
    cells = ['<span class="topic-date"><a href="{}">12:00</a></span>'] * 12 + [
        "<span title='a > b' class='topic-date'><a>no link</a><a rel=x href='{}'></a></span>",
        '<span class="topic-date"><a href="{}?a=1&amp;b=2">12:00</a></span>',
        '<span class="topic-date"><b><a href="{}">too deep</a></b></span>',
        '<span class="topic-date old"><a href="{}">other class</a></span>',
    ]
    for _, fetch_id, time in _generate_fetches(random, 150):
        sampled_cells = random.choices(cells, k=random.choice([0, 1, 2, 8, 8]))
        body = "".join(cell.format(_path(random)) for cell in sampled_cells)
        html = _generate_html_document(
            random, body, decoy=cells[0].format("/decoy.htm")
        )
        yield {"fetch_id": fetch_id, "fetched_at": time, "url": FORUM_URL, "html": html}
