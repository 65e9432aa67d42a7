"""Brute-force references for exact jobs with no SQL statement, each named after its job."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import cache
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np

from postfeed.functions.urls import FORUM_URL, STICKER_PREFIX
from tests.support import dom
from tests.support.tables import read_rows

_POST_COLUMNS = ("id", "hour", "topic", "auteur", "message", "stickers")
_FETCH_ORDER = itemgetter("fetched_at", "fetch_id")


def _select_columns(row: dict, *columns: str) -> dict:
    return {column: row[column] for column in columns}


def group_rows(rows: Iterable[dict], column: str) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def hosted(post: dict) -> list[str]:
    return [
        url for url in post["stickers"] or [] if url and url.startswith(STICKER_PREFIX)
    ]


def words(post: dict) -> list[str]:
    tokens = (post["message"] or "").split(" ")
    return [token for token in tokens if len(token.encode("utf-16-le")) >= 10]


def items(post: dict) -> dict[str, list]:
    return {
        "sticker": hosted(post),
        "author": [post["auteur"]],
        "word": words(post),
        "topic": [post["topic"]],
    }


def top_counts(counts: Counter, size: int) -> list[tuple]:
    ranked_items = sorted(
        counts, key=lambda item: (-counts[item], item is not None, item)
    )
    return [(item, counts[item]) for item in ranked_items[:size]]


@cache
def posts(folder: str) -> list[dict]:
    """Return the earliest received record for each archived post, ordered by ID."""
    rows = sorted(read_rows(folder, "forum_posts"), key=itemgetter("id", "received_at"))
    return [records[0] for records in group_rows(rows, "id").values()]


def page_links(folder: str) -> Iterator[dict]:
    for listing in sorted(read_rows(folder, "listing_pages"), key=_FETCH_ORDER):
        hrefs = [
            link.attributes["href"]
            for link in dom.parse(listing["html"] or "").below("a")
            if "href" in link.attributes
            and (link.parent.tag, link.parent.attributes.get("class"))
            == ("span", "topic-date")
        ]
        for pos, href in enumerate(hrefs):
            link = {**listing, "pos": pos, "url": FORUM_URL + href}
            yield _select_columns(link, "fetch_id", "pos", "fetched_at", "url")


def listing_to_fetch_queue(folder: str) -> list[dict]:
    return [link for link in page_links(folder) if link["pos"]]


stream_fetch_queue = listing_to_fetch_queue


def topic_links_distinct(folder: str) -> Iterator[dict]:
    for url, links in group_rows(listing_to_fetch_queue(folder), "url").items():
        yield {
            "url": url,
            "times_queued": len(links),
            "listings": len(group_rows(links, "fetch_id")),
            "first_listed_at": links[0]["fetched_at"],
            "last_listed_at": links[-1]["fetched_at"],
        }


def _with_thread_id(rows: Iterable[dict]) -> Iterator[dict]:
    for row in rows:
        if match := re.search("/t-([0-9]{1,18})-", row["url"]):
            yield {**row, "thread": int(match[1])}


def front_page_stays(folder: str) -> Iterator[dict]:
    queue = listing_to_fetch_queue(folder)
    listing_ids = list(group_rows(queue, "fetch_id"))
    for thread, links in group_rows(_with_thread_id(queue), "thread").items():
        links_by_listing = dict(group_rows(links, "fetch_id"))
        runs = [
            list(run)
            for is_listed, run in groupby(listing_ids, links_by_listing.__contains__)
            if is_listed
        ]
        for run_number, run in enumerate(runs, 1):
            yield {
                "thread": thread,
                "stay": run_number,
                "first_at": links_by_listing[run[0]][0]["fetched_at"],
                "last_at": links_by_listing[run[-1]][0]["fetched_at"],
                "listings": len(run),
                "best_pos": min(
                    links_by_listing[listing_id][0]["pos"] for listing_id in run
                ),
            }


def stream_link_fetch_match(folder: str) -> Iterator[dict]:
    pages = sorted(read_rows(folder, "topic_pages"), key=_FETCH_ORDER)
    fetches_by_url = group_rows(
        (page for page in pages if page["html"] is not None), "url"
    )
    for link in listing_to_fetch_queue(folder):
        matched_fetch = {"page_fetch_id": None, "wait_us": None}
        for page in reversed(fetches_by_url[link["url"]]):
            wait_us = (page["fetched_at"] - link["fetched_at"]) // timedelta(
                microseconds=1
            )
            if 0 <= wait_us <= 300_000_000:
                matched_fetch = {"page_fetch_id": page["fetch_id"], "wait_us": wait_us}
        yield {
            "listing_id": link["fetch_id"],
            **_select_columns(link, "pos", "url"),
            **matched_fetch,
        }


def _parse_block(block: dom.Node) -> dict:
    bodies = block.below("div", "class", "txt-msg text-enrichi-forum")[:1]
    dates = block.below("div", "class", "bloc-date-msg")[:1]
    spans = [span for date in dates for span in date.below("span")]
    images = [image for body in bodies for image in body.below("img")]
    url_attrs = [
        "alt" if re.match("http", i.attributes.get("alt", "http")) else "src"
        for i in images
    ]
    stickers = [image.attributes.get(name) for image, name in zip(images, url_attrs)]
    checks = {
        "bad_id": re.fullmatch("[0-9]{1,18}", block.attributes.get("data-id", "")),
        "no_text": bodies,
        "no_image": block.below("img"),
        "no_date": spans,
        "bad_sticker": None not in stickers,
    }
    for reason, passed in checks.items():
        if not passed:
            return {"reason": reason}
    quotes = bodies[0].below("blockquote")
    return {
        "reason": None,
        "id": int(block.attributes["data-id"]),
        "hour": spans[0].text(),
        "auteur": block.below("img")[0].attributes.get("alt"),
        "message": "".join(
            p.text() for p in bodies[0].below("p") if p.parent is bodies[0]
        ),
        "stickers": stickers,
        "quoted": [
            any(image in quote.below("img") for quote in quotes) for image in images
        ],
    }


@cache
def _parse_page_blocks(folder: str) -> list[dict]:
    """Return one row per post block or failed page, in fetch order."""
    rows = []
    for page in sorted(read_rows(folder, "topic_pages"), key=_FETCH_ORDER):
        tree = dom.parse(page["html"] or "")
        titles = tree.below("span", "id", "bloc-title-forum")
        if not titles:
            reason = "no_html" if page["html"] is None else "no_title"
            rows.append({**page, "pos": -1, "is_last": False, "reason": reason})
            continue
        blocks = tree.below("div", "class", "bloc-message-forum mx-2 mx-lg-0")
        for pos, block in enumerate(blocks):
            metadata = {
                "pos": pos,
                "is_last": block is blocks[-1],
                "topic": titles[0].text(),
            }
            rows.append({**page, **metadata, **_parse_block(block)})
    return rows


def _valid_post_blocks(folder: str) -> list[dict]:
    return [block for block in _parse_page_blocks(folder) if not block["reason"]]


def pages_to_posts(folder: str) -> list[dict]:
    return [
        _select_columns(post, "fetch_id", "pos", *_POST_COLUMNS)
        for post in _valid_post_blocks(folder)
    ]


def page_failures(folder: str) -> list[dict]:
    failed = (block for block in _parse_page_blocks(folder) if block["reason"])
    return [
        _select_columns(block, "fetch_id", "pos", "url", "reason", "is_last")
        for block in failed
    ]


def skipped_pages(folder: str) -> Iterator[dict]:
    failed_ids = {
        block["fetch_id"] for block in _parse_page_blocks(folder) if block["pos"] == -1
    }
    fetch_times = defaultdict(lambda: defaultdict(list))
    for page in read_rows(folder, "topic_pages"):
        if match := re.search("/t-([0-9]{1,18})-([0-9]{1,9})-", page["url"]):
            times = [] if page["fetch_id"] in failed_ids else [page["fetched_at"]]
            fetch_times[int(match[1])][int(match[2])] += times
    for thread, times in fetch_times.items():
        missing = {
            number for number in range(1, max(times) + 1) if not times.get(number)
        }
        gap_starts, gap_ends = (
            sorted(n for n in missing if n + step not in missing) for step in (-1, 1)
        )
        for start, end in zip(gap_starts, gap_ends):
            yield {
                "thread": thread,
                "from_page": start,
                "to_page": end,
                "left_at": max(times[start - 1], default=None),
                "resumed_at": min(times[end + 1], default=None),
            }


def quoted_sticker_share(folder: str) -> Iterator[dict]:
    use_counts, quoted_counts = Counter(), Counter()
    for first, *_ in group_rows(_valid_post_blocks(folder), "id").values():
        use_counts.update(hosted(first))
        quoted_counts.update(
            url
            for url, is_quoted in zip(first["stickers"], first["quoted"])
            if is_quoted
        )
    for url, n in use_counts.items():
        yield {
            "sticker": url,
            "uses": n,
            "quoted": quoted_counts[url],
            "quoted_share": quoted_counts[url] / n,
        }


def archive_backfill_from_pages(folder: str) -> Iterator[dict]:
    archived_ids = {post["id"] for post in posts(folder)}
    for first, *_ in group_rows(_valid_post_blocks(folder), "id").values():
        if first["id"] not in archived_ids:
            metadata = {
                "received_at": first["fetched_at"],
                "fetch_id": first["fetch_id"],
            }
            yield {**_select_columns(first, *_POST_COLUMNS), **metadata}


def scrape_to_feed(folder: str) -> Iterator[dict]:
    bookmarks = Counter(
        {row["topic"]: row["last_id"] for row in read_rows(folder, "bookmarks")}
    )
    for post in _valid_post_blocks(folder):
        if post["id"] > bookmarks[post["topic"]]:
            yield _select_columns(post, "fetch_id", "pos", *_POST_COLUMNS)
            if post["is_last"]:
                bookmarks[post["topic"]] = post["id"]


def stream_pages_to_boards(folder: str) -> Iterator[dict]:
    feed_items = [items(post) for post in scrape_to_feed(folder)]
    for kind, size in {"sticker": 15, "author": 10, "word": 15, "topic": 10}.items():
        counts = Counter(item for post in feed_items for item in post[kind])
        for rank, (item, n) in enumerate(top_counts(counts, size), 1):
            yield {"kind": kind, "place": rank, "item": item, "n": n}


def leaderboard_replay_3s(folder: str) -> Iterator[dict]:
    def get_batch_start(row: dict):
        time = row["received_at"]
        return time.replace(second=time.second // 3 * 3, microsecond=0)

    counts, ranking = Counter(), []
    rows = sorted(filter(hosted, read_rows(folder, "forum_posts")), key=get_batch_start)
    for start, batch in groupby(rows, get_batch_start):
        counts.update(url for row in batch for url in hosted(row))
        ranking, previous_ranking = [url for url, _ in top_counts(counts, 15)], ranking
        if ranking != previous_ranking:
            for rank, url in enumerate(ranking, 1):
                yield {
                    "batch_start": start,
                    "place": rank,
                    "sticker": url,
                    "n": counts[url],
                }


def frequent_sticker_sets(folder: str) -> Iterator[dict]:
    baskets = [set(hosted(post)) for post in posts(folder) if hosted(post)]

    def extend_itemset(
        itemset: list[str], matching_baskets: list[set]
    ) -> Iterator[dict]:
        if len(itemset) > 1:
            metrics = {
                "posts": len(matching_baskets),
                "support": len(matching_baskets) / len(baskets),
            }
            yield {"stickers": itemset, "set_size": len(itemset), **metrics}
        candidate_counts = Counter(
            url for basket in matching_baskets for url in basket if [url] > itemset[-1:]
        )
        for url, n in candidate_counts.items():
            if len(itemset) < 5 and n >= max(2, len(baskets) / 5000):
                yield from extend_itemset(
                    [*itemset, url],
                    [basket for basket in matching_baskets if url in basket],
                )

    return extend_itemset([], baskets)


def build_adjacency(edges: Iterable[tuple]) -> dict[object, set]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    return neighbours


def shortest_path_lengths(source, neighbours: dict) -> dict:
    hops, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in neighbours.get(node, set()) - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def topic_families(folder: str) -> Iterator[dict]:
    polls = list(_with_thread_id(read_rows(folder, "topic_polls")))
    poll_counts = Counter(poll["thread"] for poll in polls)
    neighbours = build_adjacency((poll["thread"], poll["topic"]) for poll in polls)
    for thread in poll_counts:
        component = shortest_path_lengths(thread, neighbours)
        threads = component.keys() & poll_counts.keys()
        yield {
            "thread": thread,
            "family": min(threads),
            "threads": len(threads),
            "titles": len(component) - len(threads),
            "polls": sum(poll_counts[member] for member in threads),
        }


def count_replies(folder: str) -> Counter:
    """Count replies per (author, recipient) pair, inferred from consecutive posts in a topic."""
    topics = (
        rows
        for topic, rows in group_rows(posts(folder), "topic").items()
        if topic is not None
    )
    pairs = ((b["auteur"], a["auteur"]) for rows in topics for a, b in pairwise(rows))
    return Counter(pair for pair in pairs if None not in pair and pair[0] != pair[1])


def author_influence(folder: str) -> Iterator[dict]:
    counts = count_replies(folder)
    author_index = {name: i for i, name in enumerate(build_adjacency(counts))}
    weights = np.zeros((len(author_index), len(author_index)))
    for (author, recipient), n in counts.items():
        weights[author_index[recipient], author_index[author]] = n
    transition_weights = weights + (weights.sum(axis=0) == 0)
    coefficients = np.eye(
        len(author_index)
    ) - 0.85 * transition_weights / transition_weights.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(len(author_index), 0.15) / len(author_index)
    ).tolist()
    for name, i in author_index.items():
        yield {
            "auteur": name,
            "score": scores[i],
            "answers_received": int(weights[i].sum()),
        }


def author_circles(folder: str) -> Iterator[dict]:
    counts = count_replies(folder)
    neighbours = build_adjacency(
        pair for pair, n in counts.items() if min(n, counts[pair[::-1]]) >= 2
    )
    for name, partners in neighbours.items():
        component = shortest_path_lengths(name, neighbours)
        sizes = {"circle_size": len(component), "partners": len(partners)}
        yield {"auteur": name, "circle": min(component), **sizes}


def author_core_numbers(folder: str) -> Iterator[dict]:
    neighbours = build_adjacency(count_replies(folder))
    degrees = {name: len(contacts) for name, contacts in neighbours.items()}
    core = 0
    while degrees:
        min_degree_node = min(degrees, key=degrees.get)
        core = max(core, degrees.pop(min_degree_node))
        for neighbour in neighbours[min_degree_node] & degrees.keys():
            degrees[neighbour] -= 1
        yield {
            "auteur": min_degree_node,
            "contacts": len(neighbours[min_degree_node]),
            "core": core,
        }


def watchlist_distance(folder: str) -> Iterator[dict]:
    watched_authors = {
        row["auteur"] for row in read_rows(folder, "watched_authors")
    } - {None}
    neighbours = build_adjacency(count_replies(folder))
    nearest_by_author = {}
    for source in watched_authors & {post["auteur"] for post in posts(folder)}:
        for name, hops in shortest_path_lengths(source, neighbours).items():
            nearest_by_author[name] = min(
                (hops, source), nearest_by_author.get(name, (hops, source))
            )
    for name, (hops, nearest) in nearest_by_author.items():
        yield {"auteur": name, "hops": hops, "nearest": nearest}
