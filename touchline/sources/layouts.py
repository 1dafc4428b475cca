"""Selectors and row parsers for each page layout.

A layout parser takes a page and returns its rows, each a list of cell strings, or None if the
expected table is missing. `pages.parse_pages` runs these parsers inside Spark tasks.
"""

from touchline.sources.markup import Page

# Site-specific selectors. Update these after a site redesign, which shows up as blank pages in
# `page_extraction_health`.
MATCH_SELECTOR = ".event__match"
MATCH_SIDE_SELECTORS = (".event__homeParticipant", ".event__awayParticipant")
MATCH_TEAM_SELECTOR = "data-testid=wcl-scores-simpleText-01"
MATCH_SCORE_SELECTORS = (".event__score--home", ".event__score--away")
MATCH_LINK_SELECTOR = ".eventRowLink"

STATISTIC_SELECTOR = "data-testid=wcl-statistics"
STATISTIC_FIELD_SELECTORS = (
    ".wcl-category_7qsgP",
    ".wcl-homeValue_-iJBW",
    ".wcl-awayValue_rQvxs",
)

TABLE_BODY_SELECTOR = "div.ui-table__body"
TABLE_ROW_SELECTOR = "div.ui-table__row"
TABLE_FIELD_SELECTORS = ("div.tableCellRank", "a.tableCellParticipant__name")
TABLE_VALUE_SELECTOR = "span.table__cell--value"

SQUAD_TABLE_SELECTOR = "table.items"
SQUAD_TEAM_CELL_INDEX = 1
SQUAD_NUMERIC_CELL_INDICES = (3, 5, 6)


def results(page: Page) -> list[list]:
    """Extract the home team, away team, home score, away score and link of each listed match."""

    def extract_team_name(match: int, side_selector: str) -> str | None:
        names = (
            name
            for container in page.all(match, side_selector)
            for name in page.all(container, MATCH_TEAM_SELECTOR)
        )
        return page.text(next(names, None))

    return [
        [
            *(
                extract_team_name(match, side_selector)
                for side_selector in MATCH_SIDE_SELECTORS
            ),
            *_extract_fields(page, match, MATCH_SCORE_SELECTORS),
            page.link(page.first(match, MATCH_LINK_SELECTOR)),
        ]
        for match in page.all(Page.ROOT, MATCH_SELECTOR)
    ]


def stats(page: Page) -> list[list]:
    """Extract the label, home value and away value of each statistics block."""
    return [
        _extract_fields(page, block, STATISTIC_FIELD_SELECTORS)
        for block in page.all(Page.ROOT, STATISTIC_SELECTOR)
    ]


def standings(page: Page) -> list[list] | None:
    """Extract the rank, team and value cells from each row of the first league table."""
    body = page.first(Page.ROOT, TABLE_BODY_SELECTOR)
    if body is None:
        return None
    return [
        [
            *_extract_fields(page, row, TABLE_FIELD_SELECTORS),
            *map(page.text, page.all(row, TABLE_VALUE_SELECTOR)),
        ]
        for row in page.all(body, TABLE_ROW_SELECTOR)
    ]


def values(page: Page) -> list[list | None] | None:
    """Extract each squad's team, mean age, and mean and total value. Filler rows become None."""
    body = page.first(page.first(Page.ROOT, SQUAD_TABLE_SELECTOR), "tbody")
    if body is None:
        return None

    def parse_squad_row(cells: list[int]) -> list | None:
        if len(cells) <= max(SQUAD_NUMERIC_CELL_INDICES):
            return None
        team_link = page.first(cells[SQUAD_TEAM_CELL_INDEX], "a")
        return [
            page.text(team_link),
            *(page.text(cells[index]) for index in SQUAD_NUMERIC_CELL_INDICES),
        ]

    return [
        parse_squad_row(page.children(row, "td")) for row in page.children(body, "tr")
    ]


def _extract_fields(
    page: Page, row: int, selectors: tuple[str, ...]
) -> list[str | None]:
    return [page.text(page.first(row, selector)) for selector in selectors]


LAYOUT_PARSERS = {
    "results": results,
    "stats": stats,
    "standings": standings,
    "values": values,
}
