"""Small versions of all input tables, covering edge cases and malformed records.

All rows, including the corrupted CSV text, are synthetic.
"""

import random
from datetime import date, timedelta
from math import inf, nan
from pathlib import Path

from curbscore.sources import schemas
from tests.rows import (
    DEFAULT_POINT,
    make_accident,
    make_arrest,
    parse_timestamp,
    make_file_lines,
    make_location,
    make_trip,
    update,
    write_parquet,
    make_zone,
)

SCHEMAS = {
    "taxi_trips": schemas.TRIPS,
    "trip_lines": schemas.LINES,
    "arrests": schemas.ARRESTS,
    "arrest_updates": schemas.ARREST_UPDATES,
    "arrest_lines": schemas.LINES,
    "accidents": schemas.ACCIDENTS,
    "taxi_zones": schemas.POINTS,
    "crime_points": schemas.POINTS,
    "locations": schemas.LOCATIONS,
}

HUGE_ID = 2**40
GRID_POINTS = [
    (41.35005 + 0.0004 * i, -62.20005 - 0.0005 * j) for i in range(6) for j in range(5)
]
EXTREME_POINTS = [
    (90.0, 0.0),
    (89.9999, 120.0),
    (0.0, 180.0),
    (0.0, -179.9999),
    (-0.00005, 0.00005),
]
TRUNCATION_DRIFT_POINTS = [(40.4907, -62.2), (40.49075, -62.2), (40.49065, -62.2)]
BAD_POINTS = [
    (None, -62.2),
    (41.3, None),
    (nan, -62.2),
    (41.3, inf),
    (90.5, 0.0),
    (1e12, 1e12),
]
ALL_POINTS = GRID_POINTS + EXTREME_POINTS + TRUNCATION_DRIFT_POINTS + BAD_POINTS

BAD_DATES = [
    None,
    "",
    "02/30/2017",
    "2017-03-06",
    "3/6/2017",
    "03/06/17",
    "03/06/2017\n",
]
BAD_DATES += [" 03/06/2017", "01/01/0000", "13/01/2017", "٠٣/٠٦/٢٠١٧", "02/29/1900"]
GOOD_DATES = [
    "03/06/2017",
    "03/07/2017",
    "04/01/2017",
    "02/29/2016",
    "12/31/2018",
    "01/01/2019",
]
GOOD_DATES += ["01/01/0001", "10/10/1582", "06/15/1917", "11/15/2018"]
TEXTS = [
    None,
    "",
    "LOITERING",
    "loitering ",
    "Écart",
    "x" * 200,
    "y" * 200 + " ",
    "🚧" * 201,
    "\uffff",
]
TIMESTAMPS = [
    "2017-03-06 10:00",
    "2017-03-12 02:00",
    "2017-04-01 00:00",
    "2018-01-01 00:00",
]


def write(data_dir: Path, rows_by_table: dict[str, list]) -> str:
    for name, schema in SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", schema, rows_by_table.get(name, []))
    return str(data_dir)


def generate_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    return {
        "taxi_trips": _generate_trips(rng),
        "trip_lines": _generate_trip_lines(),
        "arrests": _generate_arrests(rng),
        "arrest_updates": _generate_updates(rng),
        "arrest_lines": _generate_arrest_lines(),
        "accidents": _generate_accidents(rng),
        "taxi_zones": _generate_zones(),
        "crime_points": [
            make_zone(90 - 2 * i, 7, p)
            for i, p in enumerate(ALL_POINTS + [DEFAULT_POINT])
        ],
        "locations": _generate_locations(),
    }


def _generate_trips(rng: random.Random) -> list[dict]:
    random_trips = [
        make_trip(
            parse_timestamp(rng.choice(TIMESTAMPS))
            + timedelta(minutes=5 * rng.randint(-40, 40)),
            minutes=rng.choice([-5, 0, 5, 10, 12.505, 60, 180, 181]),
            pulocationid=rng.choice([1, 1, 1, 2, 3, 4, 9, HUGE_ID, -1, None]),
            dolocationid=rng.choice([1, 2, 3, 4, 77, None]),
            passenger_count=rng.choice([0, 1, 2, 112]),
            trip_distance=rng.choice([-1.9, -0.0, 0.0, 0.1, 0.7, 1.1, 1.99, 2.0, 2.9]),
            total_amount=rng.choice([-3.3, 5.0, 5.01, 10.0, 20.5, 200.0]),
            file_month=rng.choice(
                [date(2017, 3, 1), date(2017, 4, 1), date(2017, 12, 1)]
            ),
        )
        for _ in range(500)
    ]
    required_columns = ["vendorid", "passenger_count", "trip_distance", "total_amount"]
    incomplete = [
        make_trip(None),
        make_trip(None),
        *[make_trip(**{name: None}) for name in required_columns],
    ]
    incomplete += [
        make_trip(**{name: value})
        for name in required_columns[2:]
        for value in (nan, nan, inf, -inf)
    ]
    april = {"file_month": date(2017, 4, 1)}
    boundary_times = ["00:29:59.999999", "00:30:00", "23:30:00", "23:59:59"]
    boundary_trips = [
        make_trip(f"{d} {t}", **april)
        for d in ("1969-12-31", "2041-05-31")
        for t in boundary_times
    ]
    sum_edge_cases = [
        make_trip(pulocationid=20, trip_distance=d) for d in (0.1, 0.7, 2.2)
    ]
    sum_edge_cases += [
        make_trip(pulocationid=21, total_amount=a) for a in (1e18, 12.5, 1e300, -1e300)
    ]
    sum_edge_cases += [
        make_trip(pulocationid=22, total_amount=a, **april) for a in (1e18, 12.5, -1e18)
    ]
    sum_edge_cases += [
        make_trip(
            pulocationid=23, total_amount=2147483647.99, trip_distance=2147483648.0
        )
    ]
    redelivered = [row | april for row in random_trips[:30]]
    return (
        random_trips
        + random_trips[:10]
        + redelivered
        + incomplete
        + boundary_trips
        + sum_edge_cases
    )


def _random_arrest(rng: random.Random) -> dict:
    return {
        "point": rng.choice(ALL_POINTS + [DEFAULT_POINT] * 20),
        "arrest_date": rng.choice(GOOD_DATES * 5 + BAD_DATES),
        "pd_cd": rng.choice([None, 10, 11, 12]),
        "ky_cd": rng.choice([None, 0, 1, 1, 2, -5, 70_000]),
        "ofns_desc": rng.choice(TEXTS),
    }


def _generate_arrests(rng: random.Random) -> list[dict]:
    rows = [make_arrest(key, **_random_arrest(rng)) for key in range(400)]
    rows += [
        make_arrest(500 + code, GRID_POINTS[1], ky_cd=100 + code) for code in range(70)
    ]
    rows += [
        make_arrest(HUGE_ID, ky_cd=3, ofns_desc="🚧" * 201),
        make_arrest(-1, pd_cd=99, ky_cd=None),
    ]
    return rows + rows[:40]


def _generate_updates(rng: random.Random) -> list[dict]:
    update_times = ["2019-01-08 06:00", "2019-01-15 06:00", "2019-03-10 02:30"]
    keys = [*range(30), *range(900, 930), HUGE_ID]
    return [
        update(i, rng.choice(update_times), rng.choice(keys), **_random_arrest(rng))
        for i in range(200)
    ]


def _generate_accidents(rng: random.Random) -> list[dict]:
    rows = [
        make_accident(
            accident_id,
            parse_timestamp(rng.choice(TIMESTAMPS))
            + timedelta(minutes=5 * rng.randint(-12, 12)),
            rng.choice(ALL_POINTS + [DEFAULT_POINT] * 10),
            accident_type=rng.choice([None, 1, 8]),
            accident_description=rng.choice([*TEXTS, "two\nlines"]),
        )
        for accident_id in range(120)
    ]
    return (
        rows
        + rows[:15]
        + [make_accident(200, None), make_accident(201, "2017-03-06 10:30:00.000001")]
    )


def _generate_zones() -> list[dict]:
    return [
        make_zone(1, 4, BAD_POINTS[4], "Lost"),
        make_zone(3, 2, DEFAULT_POINT),
        make_zone(4, 1, DEFAULT_POINT),
        make_zone(7, 3, GRID_POINTS[-1], None),
        make_zone(8, 4, (41.36, -62.21), "Hill"),
        make_zone(9, 3, (41.40, -62.30), "Hill"),
        make_zone(10, None, GRID_POINTS[8]),
        make_zone(11, None, BAD_POINTS[0]),
        make_zone(12, 700, (0.001, -179.999), ""),
        make_zone(13, 9, (89.995, -60.0), "Pole"),
        make_zone(14, 10, BAD_POINTS[2]),
        make_zone(15, 11, (41.5, -62.5), None),
    ]


def _generate_locations() -> list[dict]:
    points = GRID_POINTS[::2] + [DEFAULT_POINT, GRID_POINTS[1]]
    points += EXTREME_POINTS[::2] + TRUNCATION_DRIFT_POINTS[:2] + BAD_POINTS
    return [
        make_location(1, (41.35, -62.2), "Harbour"),
        make_location(2, (41.35, -62.2), "Elsewhere"),
        make_location(3, None, None),
        make_location(11, (41.5, -62.5), None),
        make_location(HUGE_ID, GRID_POINTS[3]),
        *[make_location(501 + 3 * i, point) for i, point in enumerate(points)],
    ]


def _generate_trip_lines() -> list[dict]:
    columns = [field.split()[0] for field in schemas.TRIP_FIELDS.split(",")][:17]
    valid_line = "2,2018-12-31 23:45:00,2019-03-10 02:30:00,2,1.25,1,N,7,8,1,6,0,0.5,0,0,0.3,7.80"

    def make_line(**overrides: str) -> str:
        return ",".join(
            (dict(zip(columns, valid_line.split(","))) | overrides).values()
        )

    numbers = [
        "",
        " 1",
        "1 ",
        "+1",
        "1e3",
        "NaN",
        "1.",
        ".5",
        "-0.5",
        "1.99",
        "007",
        "-",
        "٣",
        "1d",
    ]
    numbers += [
        "2147483648",
        "-2147483648",
        "9223372036854775807",
        "9223372036854775808",
        "9" * 400,
    ]
    timestamps = [
        "",
        "2019-02-30 10:00:00",
        "2019-01-01T10:00:00",
        "2019-01-01 24:00:00",
        "2019-01-01",
    ]
    timestamps += ["2019-01-01 10:00:60", "0000-01-01 00:00:00", "2019-03-10 02:15:00"]
    numeric_columns = [
        "vendorid",
        "passenger_count",
        "trip_distance",
        "pulocationid",
        "extra",
        "total_amount",
    ]
    body = [
        make_line(),
        make_line(),
        "",
        ",".join(columns),
        make_line()[:40],
        make_line() + make_line(),
        "," * 16,
        make_line() + ",",
    ]
    body += [
        make_line(**{name: number}) for name in numeric_columns for number in numbers
    ]
    body += [make_line(tpep_pickup_datetime=timestamp) for timestamp in timestamps]
    body += [make_line(store_and_fwd_flag='"Y' + "z" * 50_000)]
    reordered = [
        ",".join(reversed(columns)).upper() + ",VendorID,,tip",
        ",".join(reversed(valid_line.split(","))) + ",x,y,z",
    ]
    return [
        *make_file_lines("trips_2018-12_001.csv", [",".join(columns), *body]),
        *make_file_lines("trips_2019-01 (a+b).csv", reordered),
        *make_file_lines("trips_2019-02_001.csv", [",".join(columns)]),
        *make_file_lines("trips_2019-03_001.csv", ["vendorid,unknown", "1,", "2,"]),
        *make_file_lines("trips_2019-04_001.csv", [make_line(), make_line()], first=2),
        *make_file_lines(
            "trips_2019-01[1].csv", [",".join(columns), make_line(), "1,2"]
        ),
        *make_file_lines("_notes.csv", ["note"]),
        *make_file_lines("Trips_2019-05_001.csv", [",".join(columns), make_line()]),
        *make_file_lines("trips_2018-11_001.csv", ["", make_line(), "1"]),
    ]


def _generate_arrest_lines() -> list[dict]:
    header = "ARREST_KEY,ARREST_DATE,PD_CD,PD_DESC,KY_CD,OFNS_DESC,Latitude,Longitude"
    texts = [
        "A",
        '"A, ""B"""',
        '""',
        '""""',
        '" "',
        "",
        'A"B',
        '"A"B',
        '"A',
        ' "A"',
        "back\\slash",
    ]
    texts += ['"' + 'long, ""quoted"" ' * 5000 + '"']
    body = [
        f"{i},03/06/2017,10,,{i},{text},41.35005,-62.20005"
        for i, text in enumerate(texts)
    ]
    body += [
        "",
        header,
        '"20","03/06/2017","","","1",B,"41.35005","-62.20005"',
        body[0],
        body[0][:20],
    ]
    body += [
        ",03/06/2017,,,,,41.35005,-62.20005",
        "21,2017-03-06,1,,1,A,41.35005,-62.20005",
    ]
    body += [
        "22,03/06/2017,1,,1,A,,",
        "23,03/06/2017,1,,1,A,95,0",
        "24,03/06/2017,1,,x,A,1,1",
    ]
    body += ["25,03/06/2017,1,,1,A,NaN,1", "26,03/06/2017,1,,1,A,1,1"]
    schema_drift_lines = [
        'longitude,"latitude",desk,arrest_date,ky_cd,KY_CD',
        "-62.20005,41.35005,D1,03/07/2017,2,x",
    ]
    return [
        *make_file_lines("arrests_2019-q1_001.csv", [header, *body]),
        *make_file_lines("arrests_2019-q2_001.csv", schema_drift_lines),
        *make_file_lines("arrests_2019-q3_001.csv", body[:2], first=5),
    ]
