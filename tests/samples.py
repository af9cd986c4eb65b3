"""A small sample catalogue covering each edge case. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

START_TIME = datetime(2025, 1, 1)
BIG_ID = 2**40


def wine(wineid: int | None, **values: object) -> dict:
    defaults = {
        "winename": f"Wine {wineid}",
        "type": "Red",
        "elaborate": "Single grape",
        "grapes": "['Noir']",
        "abv": 13.0,
        "body": "Broad",
        "acidity": "Fresh",
        "vintages": "[2020, 2019]",
        "harmonize": "['Roast Goose']",
        "wineryid": 100,
        "code": "XA",
        "country": "Valdorenne",
        "regionid": 10,
        "regionname": "Colline",
        "url": f"u{wineid}",
    }
    return {"wineid": wineid, **defaults, **values}


def rating(
    ratingid: int | None, wineid: int | None, score: float | None, **values: object
) -> dict:
    defaults = {"userid": 1, "vintage": "2020", "date": datetime(2024, 3, 1, 12)}
    return {
        "ratingid": ratingid,
        "wineid": wineid,
        "rating": score,
        **defaults,
        **values,
    }


def make_submission(
    arrivalid: int, row: dict, received_at: datetime | None = None
) -> dict:
    return {
        "arrivalid": arrivalid,
        "received_at": received_at or START_TIME + timedelta(hours=arrivalid),
        **row,
    }


def make_csv_lines(
    table_name: str, files: dict[str, list[str]], first_id: int = 1
) -> list[tuple]:
    lines = [
        (file_name, table_name, line_no, line)
        for file_name, data_lines in files.items()
        for line_no, line in enumerate(["header", *data_lines], start=1)
    ]
    return [(lineid, *line) for lineid, line in enumerate(lines, start=first_id)]


def make_pages(*responses: tuple[str, object]) -> list[tuple]:
    """Build page rows from (endpoint, payload) pairs, serializing list payloads as JSON."""
    return [
        (
            pageid,
            START_TIME,
            endpoint,
            json.dumps(payload) if isinstance(payload, list) else payload,
        )
        for pageid, (endpoint, payload) in enumerate(responses, start=1)
    ]


_DUNA_FIELDS = {
    "winename": "Duna",
    "url": None,
    "regionid": 11,
    "regionname": "Côte d'Est",
    "country": "Montrevia",
}

WINES = [
    wine(1, winename="Alba", abv=12.0, harmonize="['Roast Goose', 'Braised Oxtail']"),
    wine(
        2,
        winename="Bruma",
        type="White",
        wineryid=101,
        harmonize="['Cold Cuts', 'Soufflé', 'Roast Goose']",
    ),
    wine(3, winename="Cima", harmonize="[]", vintages="[]", grapes="[ ]"),
    wine(
        4,
        **_DUNA_FIELDS,
        abv=14.0,
        harmonize="""["Chef's Pie", 'Oysters', 'Oysters']""",
        vintages="[2018, 'N.V.']",
    ),
    wine(5, winename="Eco", wineryid=102, grapes="['Gris', 'Noir', 'Gris', 'Blanc']"),
    wine(6, **_DUNA_FIELDS, abv=12.0, harmonize=" [ 'Oysters' ] "),
    wine(7, winename="", regionname="Colline Alte", wineryid=999, url="", vintages=""),
    wine(
        8,
        country=None,
        body=None,
        regionid=None,
        harmonize="['Oysters', 'Nuts, [Salted]']",
    ),
    wine(
        9, harmonize="['Roast Goose',]", grapes=None, vintages="[2020", regionname=None
    ),
    wine(
        10,
        harmonize="['roast goose', 'Souffle\u0301', 'Cold Cuts', 'Cold Cuts', 7]",
        wineryid=None,
    ),
    wine(
        -11,
        winename=' "Odd",\r\nname\\ ',
        regionid=12,
        regionname=None,
        harmonize="['Roast Goose']",
    ),
    wine(
        BIG_ID,
        winename="Alba",
        code="🍷🍷",
        harmonize="['Braised Oxtail', 'Soufflé', 'Oysters']",
    ),
]

_RATINGS_BY_WINE = {
    1: [4.0, 4.5],
    2: [4.5, 4.0, None],
    3: [5.0],
    4: [5.0] * 19 + [4.5],
    6: [3.0],
    7: [0.0, 1.25],
    8: [4.0, 4.0],
    9: [None],
    10: [2.0],
    -11: [3.1, 3.2, 3.3, 3.1],
    BIG_ID: [4.0, 4.0, 7.5],
    404: [4.0, 5.0],
    None: [1.0],
}
RATINGS = [
    *(
        rating(100 * wine_index + user, wineid, score, userid=user)
        for wine_index, (wineid, scores) in enumerate(_RATINGS_BY_WINE.items())
        for user, score in enumerate(scores, start=1)
    ),
    rating(BIG_ID, 8, 2.0, date=None, vintage=" 2020"),
    rating(
        BIG_ID + 1,
        8,
        3.0,
        userid=None,
        vintage=None,
        date=datetime(2023, 3, 31, 23, 59, 59),
    ),
    rating(BIG_ID + 2, 8, 5.0, vintage="2019", date=datetime(2023, 4, 1)),
    rating(BIG_ID + 3, 8, 1.0, userid=2, vintage=""),
]

# This local time does not exist in the test time zone because of the DST transition.
_DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 15)

TABLES = {
    "wineries": [
        (100, "Monte", "https://www.monte.example/"),
        (101, "  MONTE ", None),
        (102, 'Val, "Sud"\nCantina\\', "monte.example//"),
        (103, None, ""),
        (104, "", "http://"),
        (105, " ", "www."),
    ],
    "wines": WINES,
    "ratings": RATINGS,
    "pairing_pictures": [
        ("Roast Goose", "p1"),
        ("Braised Oxtail", "p2"),
        ("Soufflé", None),
        ("Chef's Pie", "p4"),
        ("ColdCuts", "p5"),
        ("Oysters", "p6"),
        ("Nuts, [Salted]", "p7"),
    ],
    "incoming_wineries": [
        make_submission(1, {"wineryid": 200, "wineryname": "x" * 256}),
        make_submission(2, {"wineryid": 200, "wineryname": "é" * 255}),
        make_submission(2, {"wineryid": 200, "wineryname": "é" * 255}),
        make_submission(3, {"wineryid": 200}),
        make_submission(4, {"wineryid": None, "website": "w" * 91}),
        make_submission(5, {"wineryid": 100}),
    ],
    "incoming_wines": [
        make_submission(1, WINES[0]),
        make_submission(
            2, {**WINES[0], "abv": None, "harmonize": "['Tapas', 'Oysters']"}
        ),
        make_submission(3, WINES[0]),
        make_submission(4, wine(20, code="XYZ")),
        make_submission(
            5,
            wine(
                20, wineryid=200, code="ÉÉ", harmonize="['Oysters', 'Oysters', 'Brie']"
            ),
        ),
        make_submission(
            5,
            wine(
                20, wineryid=200, code="ÉÉ", harmonize="['Oysters', 'Oysters', 'Brie']"
            ),
        ),
        make_submission(6, wine(None, harmonize="['Anchovy']")),
        make_submission(7, wine(21, wineryid=777, grapes="Noir")),
        make_submission(8, wine(4, harmonize=None)),
        make_submission(9, wine(22, wineryid=None, harmonize="[]")),
        make_submission(10, wine(22)),
        make_submission(11, WINES[7]),
    ],
    "incoming_ratings": [
        make_submission(1, rating(9001, 1, 5.0, date=START_TIME)),
        make_submission(1, rating(9001, 1, 5.0, date=START_TIME)),
        make_submission(
            2, rating(9001, 2, 5.0, date=START_TIME + timedelta(minutes=30))
        ),
        make_submission(
            3,
            rating(
                None, 1, 1.0, date=START_TIME + timedelta(minutes=60, microseconds=1)
            ),
        ),
        make_submission(
            4,
            rating(
                9002, 1, 1.0, vintage="v" * 256, date=START_TIME - timedelta(hours=164)
            ),
        ),
        make_submission(
            5,
            rating(9002, None, 2.0, date=START_TIME - timedelta(hours=163, seconds=1)),
        ),
        make_submission(
            6, rating(9003, 20, 4.0, userid=None), START_TIME - timedelta(hours=20)
        ),
        make_submission(
            7,
            rating(9004, 20, 1.0, date=None),
            START_TIME - timedelta(hours=20, seconds=1),
        ),
        make_submission(8, rating(9005, 20, 4.25), START_TIME + timedelta(hours=172)),
        make_submission(9, rating(401, 5, 2.5, date=datetime(1969, 12, 31, 23, 40))),
        make_submission(10, rating(201, 3, None)),
        make_submission(
            11,
            rating(
                9006, 8, 3.0, userid=2, date=_DST_GAP_TIMESTAMP - timedelta(minutes=30)
            ),
        ),
        make_submission(12, rating(9007, 8, 3.0, userid=2, date=_DST_GAP_TIMESTAMP)),
        make_submission(
            13,
            rating(
                9008,
                404,
                3.0,
                userid=2,
                date=_DST_GAP_TIMESTAMP + timedelta(minutes=60),
            ),
        ),
        make_submission(14, rating(9009, 1, 3.0, date=datetime(1970, 1, 1, 0, 20))),
    ],
    "bulk_lines": [
        *make_csv_lines(
            "ratings",
            {"a.csv": [r"8001,1,30,2020,4.5,\N"], "b.csv": ["8002,1,1,2020,good,"]},
        ),
        *make_csv_lines(
            "wines",
            {
                "c.csv": [
                    '30,"Rosso, ""30""",,,,12.5,,,,"[\'Oysters\', \'Brie\']",100,,,,,'
                ]
            },
            10,
        ),
    ],
    "extract_pages": make_pages(
        (
            "wine",
            [
                wine(51, winename="Old"),
                wine(50, abv="13", organic=True),
                wine(None),
                {"wineid": 52},
            ],
        ),
        (
            "wine",
            json.dumps(
                [
                    wine(51, winename="", harmonize="[]"),
                    wine(53, harmonize="['Soufflé'"),
                ],
                indent=2,
            ),
        ),
        (
            "wine",
            [
                wine(
                    54,
                    regionid="ten",
                    harmonize="['Soufflé', 'Brie', 'Soufflé']",
                    tags=[1],
                    maker={"a": 1},
                )
            ],
        ),
        ("wine", json.dumps([wine(55), wine(56)])[:-30]),
        ("wine", json.dumps([wine(57)]) + " []"),
        ("wine", [wine(58), None]),
        ("wine", None),
        ("wine", " \n"),
        ("wineries", [{"wineryid": 60, "wineryname": "Monte", "website": None}]),
        ("wineries", [{"wineryid": 60, "wineryname": "Monte", "website": None}]),
        ("wineries", '{"error": "busy"}'),
        ("wineries", "<html></html>"),
        ("wineries", []),
        (
            "ratings",
            [
                {"wineid": 50, "avg_rating": 4},
                {"wineid": 51, "avg_rating": "n/a"},
                {"wineid": 99},
            ],
        ),
        ("ratings", []),
        (
            "harmonizer",
            [
                {"snacks": "Soufflé", "url": None},
                {"snacks": "Roast Goose", "url": "p"},
                {"url": "q"},
            ],
        ),
        ("other", [{"some_id": 1}, {}]),
    ),
    "facet_requests": [
        (1, START_TIME, None, None, None),
        (2, START_TIME, "Valdorenne", None, "Roast Goose"),
        (3, START_TIME, "Valdorenne", None, "Roast Goose"),
        (4, START_TIME, "valdorenne", "Red", None),
        (5, START_TIME, None, "White", None),
        (6, START_TIME, "Montrevia", "Red", "Oysters"),
        (7, START_TIME, "", None, None),
    ],
    "card_picks": [
        (
            1,
            START_TIME,
            "select",
            None,
            "Duna",
            "Côte d'Est",
            "Fresh",
            "Red",
            "Montrevia",
        ),
        (
            2,
            START_TIME,
            "select",
            None,
            "Duna",
            "Côte d'Est",
            "Fresh",
            "Red",
            "Montrevia",
        ),
        (
            3,
            START_TIME,
            "select",
            "",
            "Duna",
            "Côte d'Est",
            "Fresh",
            "Red",
            "Montrevia",
        ),
        (
            4,
            START_TIME,
            "select",
            "u1",
            "Alba",
            "Colline Alte",
            "Fresh",
            "Red",
            "Valdorenne",
        ),
        (5, START_TIME, "select", "u5", "Eco", "Colline", "Fresh", "Red", "Valdorenne"),
        (
            6,
            START_TIME,
            "select",
            "u-11",
            WINES[10]["winename"],
            None,
            "Fresh",
            "Red",
            "Valdorenne",
        ),
        (7, START_TIME, "exclude", None, "Alba", "Colline", None, "Red", None),
        (
            8,
            START_TIME,
            "exclude",
            None,
            WINES[10]["winename"],
            None,
            None,
            "Red",
            None,
        ),
        (9, START_TIME, "exclude", None, "Duna", None, None, "Red", None),
    ],
}
