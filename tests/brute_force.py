"""Brute-force reference implementations for testing logic that SQL cannot express."""

from __future__ import annotations

import csv
import io
import json
import math
import re
import zipfile
from collections import defaultdict
from datetime import UTC, datetime
from decimal import Decimal
from fractions import Fraction
from functools import lru_cache
from html.parser import HTMLParser
from xml.dom import minidom

MISSING_MARKERS = {"", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None"}


def normalize(*parts: str | None) -> str:
    return " ".join(" ".join(filter(None, parts)).lower().split())


def parse_number(text: str | None) -> float | None:
    try:
        return float(text) if math.isfinite(float(text)) else None
    except (TypeError, ValueError):
        return None


def parse_timestamp(text: str | None) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat((text or "").strip())
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def lcs_dp(a: str, b: str) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        prev_row, row = row, [0]
        for i, y in enumerate(b):
            row.append(prev_row[i] + 1 if x == y else max(prev_row[i + 1], row[-1]))
    return row[-1]


@lru_cache(maxsize=4096)
def _position_bitmasks(text: str) -> dict[str, int]:
    return {x: sum(1 << i for i, y in enumerate(text) if x == y) for x in set(text)}


def lcs(a: str, b: str) -> int:
    """Return the LCS length using a bit-parallel ``lcs_dp`` that packs each row into an integer."""
    masks, row = _position_bitmasks(a), -1
    for y in b:
        matched = row & masks.get(y, 0)
        row = (row + matched) | (row - matched)
    return (~row & ((1 << len(a)) - 1)).bit_count()


def ratio(a: str, b: str) -> Fraction:
    return Fraction(200 * lcs(*sorted([a, b], key=len)), len(a) + len(b) or 1)


def token_set(a: str, b: str) -> Fraction:
    left, right = set(a.split()), set(b.split())
    if not left or not right:
        return Fraction(0)
    if left <= right or right <= left:
        return Fraction(100)
    shared = sorted(left & right)
    shared_text, x, y = (
        " ".join(shared + sorted(diff)) for diff in ((), left - right, right - left)
    )
    return max(ratio(x, y), ratio(shared_text, x), ratio(shared_text, y))


def partial(a: str, b: str, above=0) -> Fraction:
    """Return the best sliding-window ratio, or 0 if the LCS is too short to reach ``above``."""
    lcs_length, scores = lcs(a, b), {(0, 1)}
    for short, long in ((a, b), (b, a)):
        if len(short) <= len(long) and 200 * lcs_length >= above * (
            len(short) + lcs_length
        ):
            for start in range(1 - len(short), len(long)):
                window = long[max(start, 0) : start + len(short)]
                scores.add((200 * lcs(short, window), len(short) + len(window)))
    return max(Fraction(*score) for score in scores)


def weighted(a: str, b: str, above=0) -> Fraction:
    """Return the weighted similarity. Scores below the cutoff ``above`` may be underestimated."""
    if not a or not b:
        return Fraction(0)
    len_ratio = Fraction(max(len(a), len(b)), min(len(a), len(b)))
    token_scale = Fraction(95, 100)
    token_sorted = [" ".join(sorted(text.split())) for text in (a, b)]
    if len_ratio < 1.5:
        return max(
            ratio(a, b),
            token_scale * ratio(*token_sorted),
            token_scale * token_set(a, b),
        )
    scale = Fraction(9 if len_ratio <= 8 else 6, 10)
    if set(a.split()) & set(b.split()):
        token_score = 100
    else:
        distinct = [" ".join(sorted(set(text.split()))) for text in (a, b)]
        token_score = max(
            partial(*pair, above / scale)
            for pair in {tuple(token_sorted), tuple(distinct)}
        )
    return max(
        ratio(a, b),
        scale * partial(a, b, above / scale),
        token_scale * scale * token_score,
    )


def best(text: str | None, candidates: list[tuple], scorer, threshold) -> tuple:
    """Return the value and score of the best ``(text, value)`` candidate, taking the first on ties.

    Return ``(None, 0)`` if no candidate reaches ``threshold``.
    """
    values = {}
    for candidate, value in candidates:
        values.setdefault(candidate or "", value)
    scored = [
        (value, scorer(text or "", candidate)) for candidate, value in values.items()
    ]
    value, score = max(scored, key=lambda entry: entry[1], default=(None, 0))
    return (value, score) if score >= threshold else (None, 0)


def components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def nearest_source_distances(groups: list[set], sources) -> list[tuple]:
    """Return ``(node, distance, nearest source)`` for each node, using breadth-first search."""
    nodes = set().union(*groups)
    distances = defaultdict(list)
    for source in nodes.intersection(sources):
        visited, frontier, distance = set(), {source}, 0
        while frontier:
            for node in frontier:
                distances[node].append((distance, source))
            visited |= frontier
            frontier, distance = (
                set().union(*(g for g in groups if g & frontier)) - visited,
                distance + 1,
            )
    return [(node, *min(distances[node], default=(None, None))) for node in nodes]


class _TreeBuilder(HTMLParser):
    """Parses HTML into nested ``[tag, *children]`` lists."""

    def __init__(self, html: str):
        super().__init__()
        self.open = [["root"]]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.open[-1].append(element := [tag])
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if tag in [element[0] for element in self.open]:
            while self.open.pop()[0] != tag:
                pass
        self.handle_comment("")

    def handle_comment(self, data):
        self.open[-1].append(["gap"])

    def handle_data(self, data):
        parent = self.open[-1]
        if len(parent) > 1 and isinstance(parent[-1], str):
            parent[-1] += data
        elif parent[0] not in ("script", "style"):
            parent.append(data)


def _descendants(element):
    for child in element[1:]:
        yield child
        if isinstance(child, list):
            yield from _descendants(child)


def _find_all(element, *tags):
    return [
        node
        for node in _descendants(element)
        if isinstance(node, list) and node[0] in tags
    ]


def _get_text(element, separator):
    fragments = (
        node.strip() for node in _descendants(element) if isinstance(node, str)
    )
    return separator.join(filter(None, fragments))


def read_page(html: str | None) -> tuple:
    """Extract a page's text, heading and label-value pairs from its full document tree."""
    root = _TreeBuilder(html or "").open[0]
    rows = {
        id(row): row
        for table in _find_all(root, "table")
        for row in _find_all(table, "tr")
    }
    cells = [
        tuple(_get_text(cell, " ") for cell in _find_all(row, "td", "th"))
        for row in rows.values()
    ]
    heading = next((_get_text(h1, "") for h1 in _find_all(root, "h1")), None)
    return (
        _get_text(root, " "),
        heading,
        [row for row in cells if len(row) == 2 and row[0]],
    )


def read_csv(text: str) -> tuple | None:
    """Parse CSV text into columns and records, or return ``None`` if it is malformed."""
    *rows, sentinel = filter(
        None, csv.reader(io.StringIO(text.removeprefix("\N{BOM}") + "\nend", ""))
    )
    if (
        sentinel != ["end"]
        or not rows
        or any(len(row) > len(set(rows[0])) for row in rows)
    ):
        return None
    cells = [
        [None if cell in MISSING_MARKERS else cell for cell in row] for row in rows[1:]
    ]
    return rows[0], [dict(zip(rows[0], row)) for row in cells]


def read_json(text: str) -> tuple | None:
    """Parse JSON with scalar cells into columns and records, or return ``None`` if malformed."""
    lines = [line for line in text.split("\n") if line.strip()]
    for candidate in (text, f"[{','.join(lines)}]" if lines else ""):
        try:
            parsed = json.loads(candidate, parse_int=str, parse_float=str)
        except ValueError:
            continue
        if isinstance(parsed, list):
            return list({name: None for record in parsed for name in record}), parsed
        if not any(isinstance(column, (list, dict)) for column in parsed.values()):
            return list(parsed), [parsed]
        records = defaultdict(dict)
        for name, column in parsed.items():
            for index, cell in (
                column.items() if isinstance(column, dict) else enumerate(column)
            ):
                records[index][name] = cell
        return list(parsed), list(records.values())
    return None


def read_sheet(content: bytes, sheet: str | int, columns: list[str]) -> list[tuple]:
    """Read row numbers and the selected columns from an XLSX workbook with a standard layout."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return []
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_elements(member, tag):
        return minidom.parseString(archive.read(f"xl/{member}")).getElementsByTagName(
            tag
        )

    def get_text(node, tag):
        return "".join(
            t.firstChild.data for t in node.getElementsByTagName(tag) if t.firstChild
        )

    def parse_cell(cell):
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type == "s":
            return shared_strings[int(raw_value)]
        if raw_value and cell_type in ("", "n"):
            return str(int(Decimal(raw_value)))
        return raw_value or get_text(cell, "t")

    has_shared = "xl/sharedStrings.xml" in archive.namelist()
    shared_strings = (
        [get_text(item, "t") for item in read_elements("sharedStrings.xml", "si")]
        if has_shared
        else []
    )
    relationships = read_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    grid = defaultdict(dict)
    for index, sheet_node in enumerate(read_elements("workbook.xml", "sheet")):
        if sheet in (index, sheet_node.getAttribute("name")):
            for cell in read_elements(
                targets[sheet_node.getAttribute("r:id")].removeprefix("/xl/"), "c"
            ):
                col_ref, row_num = re.fullmatch(
                    r"(\D+)(\d+)", cell.getAttribute("r")
                ).groups()
                if parse_cell(cell):
                    grid[int(row_num)][col_ref] = parse_cell(cell)
    header = {name: col_ref for col_ref, name in reversed(grid.pop(1, {}).items())}
    if columns[0] not in header:
        return []
    return [
        (row_num, *(row.get(header.get(name)) for name in columns))
        for row_num, row in grid.items()
    ]
