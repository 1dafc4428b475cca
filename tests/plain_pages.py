"""Unoptimized reference implementation of page parsing, using the standard library's HTML parser."""

import re
from collections import Counter
from html.parser import HTMLParser

from tests.helpers import read_input
from touchline.domain import STATISTICS, STATS_URL


class Node:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.content = []

    def children(self, tag=None):
        return [c for c in self.content if isinstance(c, Node) and tag in (None, c.tag)]

    def select(self, tag=None, token=None, testid=None):
        matching_nodes = []
        for child in self.children():
            classes = (child.attributes.get("class") or "").split()
            testid_matches = testid in (None, child.attributes.get("data-testid"))
            if (
                tag in (None, child.tag)
                and token in (None, *classes)
                and testid_matches
            ):
                matching_nodes.append(child)
            matching_nodes += child.select(tag, token, testid)
        return matching_nodes

    def text(self):
        return "".join(c if isinstance(c, str) else c.text() for c in self.content)


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.open = Node(None, {}, None)
        self.feed(re.sub(r"<!--((?!-->).)*\Z", "", html or "", flags=re.DOTALL))
        self.close()

    def handle_starttag(self, tag, attrs):
        self.open.content.append(Node(tag, dict(attrs), self.open))
        if tag not in ("br", "hr", "img", "meta"):
            self.open = self.open.content[-1]

    def handle_endtag(self, tag):
        node = self.open
        while node and node.tag != tag:
            node = node.parent
        self.open = node.parent if node else self.open

    def handle_data(self, data):
        if self.open.tag != "script":
            self.open.content.append(data)


def first_text(nodes):
    return nodes[0].text().strip() if nodes else None


def integer(text):
    if re.fullmatch("[+-]?[0-9]+", text or "") and -(2**31) <= int(text) < 2**31:
        return int(text)
    return None


def decimal(text):
    return (
        float(text) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text) else None
    )


def parse_money(text):
    for unit, factor in (("mld", 1000), ("mln", 1)):
        if unit in text:
            amount = decimal(
                text.replace(unit, "").replace("€", "").replace(",", ".").strip()
            )
            return None if amount is None else amount * factor
    return 0.0


def read_pages(folder, kind=None):
    """Return deduplicated pages, oldest first, with row nodes in `elements` (None if there is no table)."""
    pages = {page["page_id"]: page for page in read_input(folder, "raw_pages")}
    pages = [page for _, page in sorted(pages.items()) if kind in (None, page["kind"])]
    for page in pages:
        root = TreeBuilder(page["html"]).root
        elements = None
        if page["kind"] == "results":
            elements = root.select(token="event__match")
        elif page["kind"] == "stats":
            elements = root.select(testid="wcl-statistics")
        elif page["kind"] == "standings":
            for body in root.select("div", "ui-table__body")[:1]:
                elements = body.select("div", "ui-table__row")
        elif page["kind"] == "values":
            for table in root.select("table", "items")[:1]:
                for body in table.select("tbody")[:1]:
                    elements = body.children("tr")
        page["elements"] = elements
    return pages


def explode_elements(pages, *columns):
    for page in pages:
        for pos, element in enumerate(page["elements"] or [], 1):
            yield {
                "page_id": page["page_id"],
                "pos": pos,
                **{k: page[k] for k in columns},
            }, element


def latest_by_url(pages):
    return list({page["url"]: page for page in pages}.values())


def results(pages):
    rows = []
    for row, match in explode_elements(pages, "league", "season"):
        for side in ("home", "away"):
            participants = match.select(token=f"event__{side}Participant")
            name_nodes = [
                n
                for p in participants
                for n in p.select(testid="wcl-scores-simpleText-01")
            ]
            row[f"{side}_team"] = first_text(name_nodes)
            row[f"{side}_score"] = integer(
                first_text(match.select(token=f"event__score--{side}"))
            )
        links = [
            link.attributes.get("href") for link in match.select(token="eventRowLink")
        ]
        row["link"] = links[0].strip() if links and links[0] is not None else None
        rows.append(row)
    return [row for row in rows if None not in row.values()]


def stat_lines(pages):
    css_classes = {
        "label": "wcl-category_7qsgP",
        "home_value": "wcl-homeValue_-iJBW",
        "away_value": "wcl-awayValue_rQvxs",
    }
    return [
        row
        | {
            name: first_text(element.select(token=css_class))
            for name, css_class in css_classes.items()
        }
        for row, element in explode_elements(pages, "url")
    ]


def standings(pages):
    columns = [
        "matches_played",
        "wins",
        "draws",
        "losses",
        "goals",
        "goal_difference",
        "points",
    ]
    rows = []
    for row, element in explode_elements(pages, "league", "season"):
        cells = element.select("span", "table__cell--value")
        row["rank"] = first_text(element.select("div", "tableCellRank"))
        row["team_name"] = first_text(element.select("a", "tableCellParticipant__name"))
        rows.append(
            row | {name: first_text(cells[i:]) for i, name in enumerate(columns)}
        )
    return rows


def squads(pages):
    column_indices = {"avg_age": 3, "market_value_avg": 5, "market_value_total": 6}
    rows = []
    for row, element in explode_elements(pages, "league", "season"):
        cells = element.children("td")
        if len(cells) >= 7:
            team = first_text(cells[1].select("a"))
            row["team"] = "UNKNOWN" if team is None else team
            rows.append(
                row
                | {name: first_text(cells[i:]) for name, i in column_indices.items()}
            )
    return rows


def extract_stat_values(page):
    """Return the last complete (home, away) pair per tracked statistic, or None if the page has no labels."""
    lines = stat_lines([page])
    if all(line["label"] is None for line in lines):
        return None
    pairs = [
        (line["label"], (line["home_value"], line["away_value"])) for line in lines
    ]
    values_by_label = {label: values for label, values in pairs if None not in values}
    return {
        s.stem: values_by_label[s.label]
        for s in STATISTICS
        if s.label in values_by_label
    }


def match_table(folder):
    pages = sorted(latest_by_url(read_pages(folder)), key=lambda page: page["url"])
    stats_by_url = {
        page["url"]: extract_stat_values(page)
        for page in pages
        if page["kind"] == "stats"
    }
    parsers = {"double": decimal, "int": integer, "string": str}
    rows, match_counts = [], Counter()
    for result in results([page for page in pages if page["kind"] == "results"]):
        segments = result["link"].split("/")
        values = (
            stats_by_url.get(STATS_URL % segments[-3]) if len(segments) > 2 else None
        )
        if values is None:
            continue
        row = {k: v for k, v in result.items() if k not in ("page_id", "pos", "link")}
        for s in STATISTICS:
            pair = map(parsers[s.data_type], values.get(s.stem, (s.default, s.default)))
            row[f"{s.stem}_home"], row[f"{s.stem}_away"] = pair
        if None not in row.values():
            match_counts[row["league"], row["season"]] += 1
            rows.append(
                row
                | {
                    "id": match_counts[row["league"], row["season"]],
                    "match_id": segments[-3],
                }
            )
    return rows


def standings_table(folder):
    rows = []
    for row in standings(read_pages(folder, "standings")):
        goals = (row.pop("goals") or "").split(":")
        row["goals_for"], row["goals_against"] = (
            goals if len(goals) == 2 else (None, None)
        )
        row["rank"] = (row["rank"] or "").removesuffix(".")
        integer_columns = row.keys() - {
            "page_id",
            "pos",
            "league",
            "season",
            "team_name",
        }
        rows.append(row | {name: integer(row[name]) for name in integer_columns})
    return [row for row in rows if None not in row.values()]


def squad_table(folder):
    pages_with_table = [
        page for page in read_pages(folder, "values") if page["elements"] is not None
    ]
    rows = squads(latest_by_url(pages_with_table))
    for row in rows:
        row["avg_age"] = decimal(row["avg_age"].replace(",", "."))
        for name in ("market_value_avg", "market_value_total"):
            row[f"{name}_mil_eur"] = parse_money(row.pop(name))
    return [row for row in rows if None not in row.values()]
