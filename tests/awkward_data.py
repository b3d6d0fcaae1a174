"""Small synthetic test tables covering nulls, duplicates, ties, hot keys and malformed text."""

import math
import random
from datetime import datetime, timedelta

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
TEAMS = [
    "Alder",
    "Birch",
    "Cédar",
    'Dune, "B"',
    "Rafters",
    "楓",
    "NA",
    "Elm\nPark",
    "Fir\\",
]
MISSPELT = ["alder", "Alder ", "BIRCH", "Bir-ch", "Cedar", "柳", " ", "", None]
STAGES = [
    "Group A",
    "Group B",
    "Final",
    "FINAL",
    "Final ",
    "final\n",
    "Semi-finals",
    "Final warm-up",
    "",
    None,
]
NOT_FINITE = [None, math.nan, math.inf, -math.inf]

MARK_TEXTS = [
    *[
        "0",
        "100",
        "100.0",
        "90",
        "89.9",
        "90.1",
        "89.95",
        "72.25",
        "72.35",
        "49.99",
        "50",
        "0.05",
        "-0",
    ],
    *[" 77 ", f"{NBSP}71", "58\t", "+64", "8.5e1", ".5", "85.", "1E2", "007", "60\n"],
    *[
        "100.1",
        "-3",
        "1e999",
        "nan",
        "-Infinity",
        "INF",
        "absent",
        "72,5",
        "85d",
        "1_0",
        "0x40",
        ".",
        "",
        None,
        "٨٥",
    ],
]

HTML_ROW = "<tr><td>x</td></tr>"
PAGES = [
    f'<h2>Alder</h2><table class="wikitable">{HTML_ROW * 4}</table><table class="wikitable"></table>',
    f"<table class=wikitable>{HTML_ROW}</table><H3> Birch <b>[edit]</b></H3><TABLE CLASS='a wikitable'>{HTML_ROW * 3}</TABLE>",
    f'<h2>Stats &amp; more</h2><table class="wikitable"><tr><td><table class="wikitable">{HTML_ROW * 2}</td></tr>{HTML_ROW}',
    f'<h3>{NBSP}C&eacute;dar [edit]</h3><div><table class="wikitable"><tr><tr></div><table>{HTML_ROW}</table>',
    f'<h2><img alt="flag"></h2><!-- <h3>Draft</h3> --><table title="a > b" class="wikitable">{HTML_ROW}</table>',
    "<h2>Alder</h2><p>No tables yet",
    "",
    None,
]

DOCUMENTS = [
    '[{"animal_name": "sea-lion", "habitat": "coast", "diet": "fish", "status": "secure"}, {}]',
    '[{"name": "frog", "habitats": null, "habitat": "pond", "diet_type": 7, "animal_name": "toad", "legs": 4}]',
    '[{"diet": "a", "animal_name": "frog", "diet": "b", "zones": [2, "s\\"x", {"k": true}], "Habitat": "7"}]',
    ' [ {"animal_n\\u0061me": "\\u00c9meu", "": "", "conservation": false, "conservation_type": "line\\nbreak"} ]\n',
    '[{"animal_name": "sea lion", "habitat_type": "s", "conservation_type": "[1]", "field.notes": 1.5}]',
    *[
        "[]",
        "[{}, null]",
        '[{"a": 1}, 2]',
        '{"a": 1}',
        '[{"a": 1}] x',
        '[{"a": 1}]]',
        '[{"a": 1}],[{"end": "1"}]',
    ],
    *[
        '[{"a": "cut',
        "[{'a': 1}]",
        '[{"a": NaN}]',
        '[{"a": 01}]',
        '[{"a": 1},]',
        "null",
        "",
        None,
    ],
]


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows of every table, deterministically for a given seed."""
    rng = random.Random(seed)
    return {
        "match_results": _generate_matches(rng),
        "teams": [
            (
                name,
                rng.choice(["NORTH", "SOUTH", "", None]),
                rng.choice([1, 5, None]),
                None,
                None,
            )
            for name in [*TEAMS[:-2], "ALDER", "桜"]
        ],
        "squads": _generate_squads(rng),
        "squad_pages": [
            (
                page_id,
                f"u{page_id % 13}",
                rng.choice([1998, 2022]),
                datetime(2026, rng.randint(1, 4), 1),
                status,
                html,
            )
            for page_id, (status, html) in enumerate(
                (s, h) for s in (200, 304, 200, 404, None) for h in PAGES
            )
        ],
        "candidates": _generate_candidates(rng),
        "animals": _generate_animals(rng),
        "animal_classes": [
            (1, 2, 'Furry, "true"', " a,\nb "),
            (2, None, "Scaly", None),
        ],
        "animal_metadata": list(enumerate(DOCUMENTS)),
        "mark_entries": _generate_marks(rng),
        "line_points": _generate_points(rng),
        "robot_positions": _generate_positions(rng),
        "floor_targets": _generate_targets(rng),
    }


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.sample(rows, len(rows) // 8) + [rows[0]] * (len(rows) // 3)
    rng.shuffle(rows)
    return rows


def _generate_matches(rng: random.Random) -> list[tuple]:
    def generate_match() -> tuple:
        home, away = (
            rng.choice(TEAMS * 3 + ["Alder"] * 12 + MISSPELT) for _ in range(2)
        )
        team = rng.choice([home, away, "Birch"])
        notes = [
            None,
            "",
            " ",
            f"{team} after penalties",
            f"{NBSP}{team}\t",
            f"{team} win after it",
            'a,"b"\r\n\\',
        ]
        kickoff = datetime(2022, 1, 1) + timedelta(
            days=rng.choice([-400, 0, 100, 181, 300])
        )
        return (
            rng.choice([*range(150), None]),
            rng.choice([1997, 1998, 2006, 2014, 2018, 2022, 2023, None]),
            rng.choice([kickoff, kickoff + timedelta(microseconds=1), None]),
            rng.choice(STAGES),
            rng.choice(["Bowl", "", None]),
            home,
            away,
            *(rng.choice([0, 1, 2, 3, None]) for _ in range(2)),
            rng.choice(notes),
            rng.choice([100, None]),
        )

    near_duplicates = [
        (
            1,
            2022,
            None,
            stage,
            stadium,
            "Alder",
            "Birch",
            home_goals,
            away_goals,
            note,
            None,
        )
        for stage, stadium, home_goals, away_goals, note in [
            ("x", None, 1, None, None),
            (None, "x", 1, None, None),
            (None, "x", None, 1, None),
            ("", "x", None, 1, ""),
            ("", "x", None, 1, "Alder"),
        ]
    ]
    return _add_duplicates(
        rng, [*near_duplicates, (None,) * 11, *(generate_match() for _ in range(400))]
    )


def _generate_squads(rng: random.Random) -> list[tuple]:
    names = [*TEAMS, *MISSPELT, "\tAlder", f"Birch{WIDE_SPACE}", "Staff"]
    years = [1998, 2006, 2022, None]
    rows = [
        (
            rng.choice(names),
            rng.choice([-1, *range(18, 30), None, None]),
            rng.choice(years),
        )
        for _ in range(70)
    ]
    return _add_duplicates(
        rng, [("Alder", 23, 2022), ("Alder", None, 2014), (None, None, None), *rows]
    )


def _generate_candidates(rng: random.Random) -> list[tuple]:
    def generate_forecast(scored: bool) -> float | None:
        ties = [0.0, 1.0, 0.5, 0.0625, 0.1875, 0.75]
        return rng.choice(
            [*ties, rng.random(), rng.random()] if scored else [*NOT_FINITE, -1.0, 37.5]
        )

    sizes = [150, 0, 1, 2, 3, 4, 7, 8, 15, 16, 17, 32, 33, 65]
    members = [
        (bracket, scored)
        for bracket, size in enumerate(sizes)
        for scored in [True] * size + [False] * 2
    ]
    rng.shuffle(members)
    rows = []
    for candidate_id, (bracket, scored) in enumerate(members):
        label = rng.choice([0, 0, 0, 1, 1, None, 2])
        rows.append(
            (
                candidate_id * 3 - 100,
                bracket,
                rng.choice([*TEAMS[1:], "", "Alder "]),
                rng.choice([None, *range(-5 + 4 * (label == 1), 7 + 4 * (label == 1))]),
                rng.choice([*NOT_FINITE, *(rng.random() for _ in range(20))]),
                rng.choice([7, None]),
                None if label in (0, 1) else 23,
                rng.choice(
                    ["NORTH", "north", "", "It's", "楓", None]
                    if label in (0, 1)
                    else ["NORTH", "UNSEEN"]
                ),
                generate_forecast(scored),
                generate_forecast(rng.random() < 0.9),
                label,
            )
        )
    return rows


def _generate_animals(rng: random.Random) -> list[tuple]:
    names = [
        "sea-lion",
        "sea lion",
        "Sea lion",
        "frog",
        "Émeu",
        " toad ",
        'a,"b"\nc',
        "楓",
        "--",
        "",
        None,
        "#1",
    ]
    rows = [
        (
            rng.choice(names),
            *rng.choices([0, 1, None], k=16),
            rng.choice([1, 2, 9, None]),
        )
        for _ in range(50)
    ]
    return _add_duplicates(rng, [*rows, (None,) * 18, ("lone", *[0] * 16, 1)])


def _generate_marks(rng: random.Random) -> list[tuple]:
    subjects = [
        "Maths",
        "maths",
        "Maths ",
        "",
        None,
        "Environmental Science",
        "書道",
        "Art 🎨",
        "100%s",
    ]
    rows = []
    for entry_id in range(420):
        student = rng.choice([0] * 20 + [*range(1, 60)])
        entered_at = datetime(2025, rng.randint(1, 6), 1)
        subject = rng.choice(
            subjects + [f"Topic {n}" for n in range(40) if student == 0]
        )
        rows.append(
            (
                entry_id,
                student,
                subject,
                rng.choice(MARK_TEXTS),
                entered_at,
                entered_at + timedelta(rng.choice([0, 70])),
            )
        )
    return _add_duplicates(rng, rows)


def _generate_points(rng: random.Random) -> list[tuple]:
    def generate_noisy_line(xs: list[float]) -> list[tuple]:
        return [(x, 2.5 * x - 1 + rng.gauss(0, 2)) for x in xs]

    invalid_points = [(1.0, y) for y in NOT_FINITE] + [(x, 1.0) for x in NOT_FINITE]
    series = [
        generate_noisy_line([rng.uniform(-10, 10) for _ in range(120)])
        + invalid_points,
        [
            (1e6 + x, y)
            for x, y in generate_noisy_line([float(x) for x in range(-10, 11)])
        ],
        [(x * 1e4 / 7, x * 3e4 / 7 + 0.1) for x in range(-30, 40)],
        [(x / 3, 7 * x / 3 + 1) for x in range(-9, 12)],
        generate_noisy_line([0.1] * 7),
        generate_noisy_line([1.0, 2.0]),
        generate_noisy_line([4.0]),
        [(1.0, 5.0), (1.0, 5.0), (3.0, 5.0)],
        [(1.0, None), (2.0, math.nan)],
    ]
    points = [
        (series_id, x, y)
        for series_id, series_points in enumerate(series)
        for x, y in series_points
    ]
    return [(point_id, *point) for point_id, point in enumerate(points)]


def _generate_positions(rng: random.Random) -> list[tuple]:
    def sample_coord() -> float | None:
        return rng.choice(
            [
                *NOT_FINITE,
                1e300,
                -4e12,
                *(float(8 * rng.randint(-15, 15)) for _ in range(40)),
            ]
        )

    logged_at = datetime(2025, 1, 1)
    rows = [
        (
            rng.choice([0, 0, 0, 1, 2, 3]),
            seq,
            logged_at,
            sample_coord(),
            sample_coord(),
            rng.choice([True, True, False, None]),
        )
        for seq in range(300)
    ]
    return _add_duplicates(
        rng,
        [
            (0, -1, logged_at, 0.0, 0.0, True),
            (1, -1, logged_at, 2.0**31 + 9, 0.5, True),
            *rows,
        ],
    )


def _generate_targets(rng: random.Random) -> list[tuple]:
    def sample_coord() -> int | None:
        return rng.choice([None, *(8 * rng.randint(-15, 15) for _ in range(20))])

    fixed_rows = [
        (0, "dust", 24, 32),
        *[(0, "dust", -39, 0)] * 2,
        (1, "dust", 2**31 - 1, 0),
        (0, "dock", 36, 48),
    ]
    kinds = ["dust"] * 8 + ["dock", "Dust"]
    rows = [
        (rng.choice([0, 0, 1, 2, 4]), rng.choice(kinds), sample_coord(), sample_coord())
        for _ in range(120)
    ]
    return [(target_id, *row) for target_id, row in enumerate(fixed_rows + rows)]
