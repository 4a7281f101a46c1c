"""Small input tables covering edge cases.

All rows, including the malformed CSV lines, are synthetic. Values are sampled from short lists so
that ties, nulls and conflicts are frequent. The data is skewed toward one customer and one order.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from tillsight import schemas

START_DATE = date(2023, 9, 25)
# Offsets from START_DATE covering month ends, a leap day, empty months and gaps of 89 to 91 days.
DAY_OFFSETS = (
    0,
    5,
    6,
    10,
    51,
    52,
    97,
    98,
    100,
    101,
    107,
    157,
    284,
    285,
    286,
    374,
    375,
    376,
    465,
)

CUSTOMER_IDS = (
    "",
    "cust00001",
    "CUST100000",
    "Ω",
    "𝒵",
    "～",
    *(f"CUST{n:05}" for n in range(60)),
)
# The two "São" differ in Unicode form; the last two sort differently by code point and by UTF-16.
REGIONS = (
    "North",
    "north",
    " North",
    "",
    "S\xe3o",
    "São",
    'A, "B"',
    "x\ny",
    "🧩",
    "～",
)
CATEGORIES = ("Tools", "Tools ", "Toys", "Unlisted", "", "back\\slash", "null")
AMOUNTS = (
    "0.00",
    "0.50",
    "1.50",
    "2.50",
    "-40.05",
    "99.99",
    "1249.00",
    "99999.50",
    "9999999.99",
)
RATES = ("0.0000", "0.1000", "0.1250", "0.3333", "-0.0300", "1.0000")

ORDER_HEADER = ",".join(schemas.ORDER_LINES.names)
GOOD_ORDER_LINES = (
    "O1,C1,2024-02-29,North,Tools,10.00,1,0.0000,10.00,0.2500",
    '"O2","C2","2024-01-01","A, ""B""","","1.5","-2","0.1","-2.7","-0.03"',
    "O3,,,,,,,,,",
    ' O4, C1 ,,"x\ny",back\\slash,9999999999999999.99,999999999,9.9999,-0,0',
    'O5,C1,0001-01-01,"""",null,007,007,0,1,0',
)
MALFORMED_ORDER_LINES = (
    "",
    "O6,C1,2024-01-01",
    "O7,C1,2024-01-01,North,Tools,1.00,1,0,1.00,0,surplus",
    'O8,C1,2024-01-01,"North,Tools,1.00,1,0,1.00,0',
    'O9,C1,2024-01-01,No"rth,Tools,1.00,1,0,1.00,0',
    'O10,C1,2024-01-01,"North" ,Tools,1.00,1,0,1.00,0',
    "O11,C1,2024-01-01,x\ny,Tools,1.00,1,0,1.00,0",
)
ORDER_LINES_WITHOUT_ID = (
    ",C1,2024-01-01,North,Tools,1.00,1,0,1.00,0",
    '"",C1,never,,,,,,,',
)
ORDER_LINES_WITH_BAD_VALUES = (
    ORDER_HEADER,
    *(
        f"O12,C1,{day},,,,,,,"
        for day in ("2023-02-29", "2024-3-7", "0000-01-01", "2024-01-01 ")
    ),
    *(
        f"O13,C1,,,,{price},,,,"
        for price in ('"1,249.00"', "1.005", "1.", ".5", "+1", "1e3", "१")
    ),
    *(f"O14,C1,,,,,{quantity},,," for quantity in ("1.0", "1000000000", " 1", '"1\n"')),
    *(f"O15,C1,,,,,,{rate},," for rate in ("15%", "10.0", "0.12345")),
)


def _random_choice(rng: random.Random, values, null_rate: float = 0.1):
    return None if rng.random() < null_rate else rng.choice(values)


def _random_date(rng: random.Random) -> date | None:
    return _random_choice(
        rng, [START_DATE + timedelta(days=offset) for offset in DAY_OFFSETS]
    )


def _random_decimal(rng: random.Random, values) -> Decimal | None:
    return _random_choice(rng, [Decimal(value) for value in values])


def _generate_order_lines(rng: random.Random) -> list[tuple]:
    def generate_order_fields() -> tuple:
        customer_id = (
            "CUST00007" if rng.random() < 0.33 else _random_choice(rng, CUSTOMER_IDS)
        )
        return customer_id, _random_date(rng), _random_choice(rng, REGIONS)

    lines = []
    for order_id, n_lines in [
        ("", 2),
        ("BULK", 200),
        *((f"O{n}", 1 + n % 3) for n in range(220)),
    ]:
        order_fields = generate_order_fields()
        for _ in range(n_lines):
            customer_id, order_date, region = (
                generate_order_fields() if rng.random() < 0.15 else order_fields
            )
            load_date = (order_date or START_DATE) + timedelta(
                days=rng.choice((0, 1, 2, 120))
            )
            line = (
                *(
                    order_id,
                    customer_id,
                    order_date,
                    region,
                    _random_choice(rng, CATEGORIES),
                ),
                *(
                    _random_decimal(rng, AMOUNTS),
                    _random_choice(rng, (-1, 0, 1, 1, 3)),
                    _random_decimal(rng, RATES),
                ),
                *(_random_decimal(rng, AMOUNTS), _random_decimal(rng, RATES)),
                datetime(*load_date.timetuple()[:3], rng.choice((0, 23))),
            )
            lines += [line] * rng.choice((1, 1, 1, 2))
    return lines


def _number_lines(file_name: str, lines, first_line: int = 1) -> list[tuple]:
    return [
        (file_name, line_no, line) for line_no, line in enumerate(lines, first_line)
    ]


def _build_order_files() -> list[tuple]:
    valid_line = GOOD_ORDER_LINES[0]
    mixed_lines = _number_lines(
        "a.csv",
        (
            ORDER_HEADER,
            *GOOD_ORDER_LINES,
            valid_line,
            *MALFORMED_ORDER_LINES,
            *ORDER_LINES_WITHOUT_ID,
            *ORDER_LINES_WITH_BAD_VALUES,
        ),
    )
    reordered_lines = [
        ",".join(reversed(line.split(","))) for line in (ORDER_HEADER, valid_line)
    ]
    long_note = '"' + 'say ""hi"", ' * 5_000 + '"'
    return [
        *mixed_lines,
        *mixed_lines[:9],
        *_number_lines("A.csv", reordered_lines),
        *_number_lines(
            "notes.csv", (f'"note",{ORDER_HEADER},note', f"{long_note},{valid_line},")
        ),
        *_number_lines(
            "misnamed.csv", (ORDER_HEADER.replace("region", "Region"), valid_line)
        ),
        *_number_lines("twice.csv", (f"{ORDER_HEADER},region", f"{valid_line},North")),
        *_number_lines("open_quote.csv", (f'{ORDER_HEADER},"', f"{valid_line},")),
        *_number_lines("headless.csv", (ORDER_HEADER, valid_line), first_line=2),
        *_number_lines("header_only.csv", (ORDER_HEADER,)),
    ]


def _build_customer_files() -> list[tuple]:
    header = ",".join(schemas.CUSTOMERS.names)
    first_file_rows = _number_lines(
        "1.csv",
        (
            header,
            "NEW,Steady,North,2024-01-01",
            "NEW,Casual,,",
            "CUST00001,,,",
            "C1,,,2023-01-01",
        ),
    )
    second_file_lines = (
        header,
        "NEW,,South,2024-02-30",
        "CUST00002,x,y,",
        ",x,y,",
        "short",
        "SAME,,North,",
    )
    return [
        *first_file_rows,
        *first_file_rows,
        *_number_lines("2.csv", second_file_lines),
        *_number_lines("10.csv", (header, "CUST00002,older,file,2020-01-01")),
        *_number_lines("3.csv", (header.replace("region", "area"), "NEW,lost,line,")),
    ]


def _generate_wholesale_tables(rng: random.Random) -> dict[str, pa.Table]:
    def generate_column(size: int, values) -> list:
        return [_random_choice(rng, values) for _ in range(size)]

    extreme_values = (float("nan"), float("inf"), 1e30)
    order_timestamps = [
        datetime(1995, 1, 1, 23) + timedelta(days=offset) for offset in DAY_OFFSETS
    ]
    tables = {
        "region": {"r_regionkey": [0, 1], "r_name": ["EAST", "WEST"]},
        "nation": {"n_nationkey": [0, 1, 2], "n_regionkey": [0, 1, 9]},
        "part": {
            "p_partkey": [0, 1, 2, 3],
            "p_type": ["PROMO", "SMALL", "promo", None],
        },
        "customer": {
            "c_custkey": list(range(30)),
            "c_nationkey": generate_column(30, (0, 0, 1, 1, 1, 2, 9)),
            "c_mktsegment": generate_column(30, ("AUTO", "")),
        },
        "orders": {
            "o_orderkey": list(range(90)),
            "o_custkey": generate_column(90, range(32)),
            "o_orderdate": generate_column(90, order_timestamps),
        },
        "lineitem": {
            "l_orderkey": [rng.randrange(95) for _ in range(400)],
            "l_partkey": generate_column(400, range(5)),
            "l_quantity": generate_column(
                400, (0.0, 0.9, 3.0, 7.9, -2.5, *extreme_values)
            ),
            "l_extendedprice": generate_column(
                400, (1.005, 2.675, -10.015, 100.0, 90_000.99, *extreme_values)
            ),
            "l_discount": generate_column(
                400, (0.0, 0.05, 0.12345, 10.0, *extreme_values)
            ),
        },
    }
    return {name: pa.table(columns) for name, columns in tables.items()}
