"""Generate small, seeded versions of all input tables with the edge cases their constraints allow.

All names, numbers and malformed text or markup are synthetic test data.
"""

import datetime
import math
import random
import unicodedata
from html import escape

from tests.helpers import write_input
from touchline.domain import SIDES, STATISTICS, STATS_URL

LEAGUES = ["open", "open", "open", "Open", "", "ligä/1=%2F", "long" * 80]
SEASONS = [
    "2021/22",
    "2022/23",
    "2023/24",
    "2024/25",
    "2024/25",
    "2025/26",
    "2098/99",
    "24",
    "",
]
TEAMS = [f"Team {n}" for n in range(18)] + ["Ash"] * 9
TEAMS += ["ASH", "Ash ", "", "Żubr", "𝔸", "ｚ", "A&B"]
MATCH_IDS = [f"m{n}" for n in range(60)] + ["M1", "", "#"]
PADDING = [
    "",
    "",
    "",
    "",
    " ",
    "\t\n",
    "\xa0",
    "\N{IDEOGRAPHIC SPACE}",
    "\N{THIN SPACE}",
]

EDGE_CASE_INTEGERS = [
    "-",
    "",
    "2.0",
    "02",
    "+3",
    "-1",
    "3 (wo)",
    "2147483647",
    "2147483648",
    "٣",
    "1 0",
]
EDGE_CASE_DECIMALS = [
    "1,5",
    ".5",
    "5.",
    ".",
    "1e3",
    "nan",
    "Infinity",
    "1d",
    "-0.5",
    "1.2.3",
    "",
]
EDGE_CASE_PERCENTAGES = [
    "55",
    "55%%",
    "55.5%",
    "55 %",
    "%",
    "nan",
    "-",
    "",
    " 45%\xa0",
    "78,5%",
    "0%",
]
MONEY_VALUES = ["1,25 mld €", "38,50 mln €", "900 tys. €"]
EDGE_CASE_MONEY_VALUES = ["-", "", "? mln €", "1.234,5 mln €", "€38,50mln"]
EDGE_CASE_MONEY_VALUES += ["5 MLN €", "2\xa0mld\xa0€", "1 mld mln"]
EDGE_CASE_LABELS = [
    "Faule",
    "",
    "RZUTY ROŻNE",
    unicodedata.normalize("NFD", "Rzuty rożne"),
]


class DirtyDataGenerator(random.Random):
    def rough(self, value, edge_cases=(), share=0.06):
        """Return `value`, replacing it with None or an edge case with probability `share`."""
        return self.choice([None, *edge_cases]) if self.random() < share else value

    def cell(self, value, edge_cases=(), share=0.06):
        text = self.rough(value, edge_cases, share)
        return (
            None
            if text is None
            else f"{self.choice(PADDING)}{text}{self.choice(PADDING)}"
        )

    def place(self):
        return {"league": self.choice(LEAGUES), "season": self.choice(SEASONS)}

    def moment(self):
        start = datetime.datetime(2025, 1, 1, tzinfo=datetime.UTC)
        return start + datetime.timedelta(minutes=self.randrange(5000))

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows

    def feed(self, num_fetches, make_rows):
        rows = []
        for fetch_id in self.sample(range(-20, 10_000), num_fetches):
            metadata = {
                "fetch_id": fetch_id,
                "fetched_at": self.moment(),
                **self.place(),
            }
            fetch_rows = make_rows()
            positions = self.sample(range(-3, 3 * len(fetch_rows)), len(fetch_rows))
            rows += [
                {**metadata, "pos": pos, **row}
                for pos, row in zip(positions, fetch_rows)
            ]
        return self.with_copies(rows)

    def with_earlier_scores(self, result_rows):
        """Add an earlier fetch of each result list, in which most home scores were different."""
        unique_rows = {
            (row["fetch_id"], row["pos"]): row for row in result_rows
        }.values()
        return result_rows + [
            row
            | {
                "fetch_id": row["fetch_id"] - 20_000,
                "home_score": self.cell(self.randrange(3)),
            }
            for row in unique_rows
        ]

    def listing(self):
        def make_link():
            url = f"https://scores.example/match/{self.choice(MATCH_IDS)}/#/summary"
            return self.cell(url, ["a/b", "", "//", f"{url}/", "/match/new/#/x"], 0.2)

        return [
            {
                **{f"{side}_team": self.cell(self.choice(TEAMS)) for side in SIDES},
                **{
                    f"{side}_score": self.cell(self.randrange(3), EDGE_CASE_INTEGERS)
                    for side in SIDES
                },
                "link": make_link(),
            }
            for _ in range(self.choice([1, 2, 12, 30]))
        ]

    def statistics(self):
        def make_value(statistic):
            value, edge_cases = {
                "double": (self.randrange(300) / 100, EDGE_CASE_DECIMALS),
                "string": (f"{self.randrange(100)}%", EDGE_CASE_PERCENTAGES),
                "int": (self.randrange(20), EDGE_CASE_INTEGERS),
            }[statistic.data_type]
            return self.cell(value, edge_cases, 0.04)

        def make_row(statistic):
            values = {f"{side}_value": make_value(statistic) for side in SIDES}
            return {
                "label": self.cell(
                    statistic.label, [None, None, *EDGE_CASE_LABELS], 0.2
                ),
                **values,
            }

        return [
            make_row(statistic)
            for statistic in self.choices(STATISTICS, k=self.choice([1, 5, 9]))
        ]

    def table(self):
        def make_row():
            integer_columns = (
                "matches_played",
                "wins",
                "draws",
                "losses",
                "goal_difference",
                "points",
            )
            cells = {
                name: self.cell(self.randrange(5), EDGE_CASE_INTEGERS, 0.04)
                for name in integer_columns
            }
            goals = self.cell("6:4", ["6-4", "6:4:0", "6 : 4", ":", "+6:-4", "6"])
            return {
                "rank": self.cell(f"{self.randrange(1, 9)}.", ["4", "=4.", "4..", "."]),
                "team_name": self.cell(self.choice(TEAMS)),
                **{name: cells[name] for name in integer_columns[:4]},
                "goals": goals,
                **{name: cells[name] for name in integer_columns[4:]},
            }

        return [make_row() for _ in range(self.choice([1, 15]))]

    def squads(self):
        return [
            {
                "team": self.cell(self.choice(TEAMS) + self.choice(["", "", " FC"])),
                "avg_age": self.cell(
                    f"2{self.randrange(9)},4", EDGE_CASE_DECIMALS, 0.2
                ),
                "market_value_avg": self.cell(
                    self.choice(MONEY_VALUES), EDGE_CASE_MONEY_VALUES, 0.2
                ),
                "market_value_total": self.cell(
                    self.choice(MONEY_VALUES), EDGE_CASE_MONEY_VALUES, 0.2
                ),
            }
            for _ in range(self.choice([1, 1, 20]))
        ]

    def match(self):
        row, home_possession = {}, self.randrange(30, 70)
        for side, possession in zip(SIDES, (home_possession, 100 - home_possession)):
            row[f"{side}_team"] = self.rough(self.choice(TEAMS))
            row[f"{side}_score"] = self.rough(
                self.randrange(3), [-1, 2**31 - 1, -(2**31)]
            )
            for statistic in STATISTICS:
                row[f"{statistic.stem}_{side}"] = self.rough(
                    self.randrange(4), [-1, 2**31 - 1]
                )
            row[f"xg_{side}"] = self.rough(self.randrange(12) / 4, [math.nan, -0.5])
            row[f"possession_{side}"] = self.rough(
                f"{possession}%", EDGE_CASE_PERCENTAGES, 0.2
            )
        return row

    def stored_match(self, row_id):
        key = {
            "id": row_id,
            **self.place(),
            "match_id": self.rough(None, MATCH_IDS[4:], 0.6),
        }
        return key | self.match()

    def archived_match(self, seq):
        row = {"seq": seq, "league": self.choice(LEAGUES), **self.match()}
        row["id"] = (
            1 if self.random() < (0.009 if row["league"] == "open" else 0.025) else 7
        )
        for side in SIDES:
            for name in (
                "avg_age",
                "market_value_avg_mil_eur",
                "market_value_total_mil_eur",
            ):
                row[f"{side}_{name}"] = self.rough(
                    self.randrange(60) / 2, [math.nan], 0.15
                )
        standings_columns = ("rank_home", "goal_difference_home", "points_home")
        row |= {name: self.rough(self.randrange(1, 4)) for name in standings_columns}
        return row | {"team_name_home": self.rough(row["home_team"])}

    def legacy_match(self, row_id):
        match = self.match()
        row = {"row_id": row_id, **self.place(), **match}
        for side in SIDES:
            row |= {
                f"goals_{side}": match[f"{side}_score"],
                f"{side}_xg": match[f"xg_{side}"],
                f"poss_{side}": match[f"possession_{side}"],
                f"{side}_corners": match[f"corners_{side}"],
                f"{side}_yellows": match[f"yellow_cards_{side}"],
                f"corner_{side}": 1,
                f"passing_{side}": self.rough(None, EDGE_CASE_PERCENTAGES),
                f"formation_{side}": "442" if side == "home" else "50%",
            }
        return row

    def element(self, tag, attribute, text):
        """Wrap `text` in an HTML element, or return an empty string if it is None."""
        if text is None:
            return ""
        attribute = attribute.replace('"', self.choice(['"', '"', "'"]))
        noise = self.choice(
            ["", "", "", "<br>", "<!-- <b>1</b> -->", "<script>'</div>'</script>"]
        )
        return f"<{tag} {attribute}>{noise}{escape(text)}</{tag.upper()}>"

    def markup(self, kind):
        element = self.element
        if kind == "results":
            team_attribute = 'data-testid="wcl-scores-simpleText-01"'
            return "".join(
                '<div title="a > b" class="done event__match">'
                + element(
                    "a", f'class=eventRowLink href="{row["link"]}"', row["link"] and ""
                )
                + "".join(
                    f'<div class="event__{side}Participant"><img alt="">'
                    f"{element('span', team_attribute, row[f'{side}_team'])}</div>"
                    + element(
                        "span", f'class="x event__score--{side}"', row[f"{side}_score"]
                    )
                    for side in SIDES
                )
                + '</div><div class="event__matchday"></div>'
                for row in self.listing()
            )
        if kind == "stats":
            classes = (
                "wcl-category_7qsgP",
                "wcl-homeValue_-iJBW",
                "wcl-awayValue_rQvxs",
            )
            return "".join(
                '<div data-testid="wcl-statistics">'
                + "".join(
                    element("div", f'class="{c}"', v)
                    for c, v in zip(classes, row.values())
                )
                + "<hr></div>"
                for row in self.statistics()
            )
        if kind == "standings":
            rows = "".join(
                '<div class="ui-table__row">'
                + element("div", 'class="tableCellRank"', rank)
                + element("a", 'class="tableCellParticipant__name"', team)
                + "".join(
                    element("span", 'class="table__cell--value"', cell)
                    for cell in cells
                )
                + "</div>"
                for rank, team, *cells in map(dict.values, self.table())
            )
            return (
                2
                * f'<div class="ui-table__row"></div><div class="ui-table__body">{rows}</div>'
            )
        nested_table = "<td><table><tbody><tr><td>1</td></tr></tbody></table></td>"
        rows = "".join(
            f"<tr>{nested_table}<td><i>{element('a', 'href=x', team)}</i></td><td></td>"
            + "".join(
                element("td", 'class="num"', cell) for cell in (age, "9", mean, total)
            )
            + "</tr>"
            for team, age, mean, total in map(dict.values, self.squads())
        )
        body = f"<thead><tr></tr></thead><tbody>{rows}</tbody>"
        return 2 * f'<table class="wide items">{body}</table>'

    def page(self, page_id):
        kind = self.choice(["results", "standings", "values", *["stats"] * 4])
        league_season = self.place()
        url = f"https://scores.example/{kind}/{self.randrange(25)}"
        if kind == "stats":
            url = STATS_URL % self.choice(MATCH_IDS)
        html = f"<!DOCTYPE html><script>{escape('<', False)}a<b</script><body>{self.markup(kind)}"
        truncated_html = html[: html.rfind("<", 0, self.randrange(40, len(html)))]
        return {
            "page_id": page_id,
            **league_season,
            "kind": "Stats" if self.random() < 0.03 else kind,
            "url": url,
            "fetched_at": self.moment(),
            "html": self.rough(
                html, ["", "<h1>503</h1>", truncated_html, truncated_html], 0.25
            ),
        }


def write_dirty_tables(folder, seed=1):
    gen = DirtyDataGenerator(seed)

    def make_stat_lines():
        match_id = gen.choice(MATCH_IDS[8:])
        return [{"match_id": match_id, **line} for line in gen.statistics()]

    return write_input(
        folder,
        raw_pages=gen.with_copies([gen.page(page_id) for page_id in range(-5, 240)]),
        result_rows=DirtyDataGenerator(-seed).with_earlier_scores(
            gen.feed(60, gen.listing)
        ),
        stat_lines=gen.feed(130, make_stat_lines),
        standings_rows=gen.feed(80, gen.table),
        squad_value_rows=gen.feed(90, gen.squads),
        team_aliases=[
            {
                "league": gen.choice(LEAGUES),
                "spelling": gen.choice(TEAMS) + gen.choice(["", " FC", " FC"]),
                "team": gen.rough(gen.choice(TEAMS), share=0.15),
            }
            for _ in range(90)
        ],
        match_stats=[
            gen.stored_match(row_id) for row_id in gen.sample(range(-30, 1500), 1200)
        ],
        merged_matches=[
            gen.archived_match(seq) for seq in gen.sample(range(-50, 2500), 1500)
        ],
        legacy_matches=[
            gen.legacy_match(row_id) for row_id in gen.sample(range(-9, 900), 200)
        ],
    )
