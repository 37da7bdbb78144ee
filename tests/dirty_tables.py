"""Small input tables in which nearly every row has a data quality issue.

All people, products and malformed lines here are synthetic test data. Values are drawn from short
lists, so that ties, duplicate rows, nulls and duplicate keys are common.
"""

from datetime import date, datetime, timedelta
from random import Random

from starloom.schemas import (
    BRONZE_SCHEMAS,
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    EXTRACT_LINES,
    EXTRACTS,
    LATE_CUSTOMERS,
    LOCATIONS,
    NEXT_CUSTOMERS,
    NEXT_PRODUCTS,
    NEXT_SALES,
    PRODUCTS,
    SALES,
)

CUSTOMER_IDS = [*range(1, 31), -4, 2**40, 2**63 - 1]
CUSTOMER_NUMBERS = [f"KN{number}" for number in range(1, 25)]
# The last two names sort differently by code point than by UTF-16 code unit.
FIRST_NAMES = [
    "Ana",
    " Ana",
    "Anna ",
    "ANA",
    "Änne",
    "Bo\t",
    "",
    "  ",
    None,
    "O'Neil",
    "Ａna",
    "\U00020bb7na",
]
LAST_NAMES = [
    "Berg",
    "Berg ",
    "Borg",
    "Burgh",
    "de la Berg",
    "",
    None,
    "L" * 80,
    "L" * 79 + "m",
]
CODES = ["S", "M", "F", " s", "m ", "f", "Female", "male", "X", "", " ", "M\t", None]
CREATE_DATES = [
    date(2020, 1, 1),
    date(2020, 1, 1),
    date(2021, 6, 30),
    date(1500, 3, 1),
    date(9999, 12, 31),
    None,
]
BIRTHDATES = [
    date(1980, 2, 29),
    date(1980, 2, 29),
    date(1995, 5, 5),
    date(1924, 1, 1),
    date(1900, 1, 1),
    None,
]
LATE_BIRTHDATES = [date(2023, 6, 1), date(2025, 1, 1), date(2025, 1, 2)]
COUNTRIES = [
    "DE",
    " de ",
    "US",
    "usa",
    "Norway",
    "Norway ",
    "NORWAY",
    "Chile\t",
    "日本",
    "n/a",
    "",
    "  ",
    None,
]
CATEGORY_PREFIXES = ["AA-BB", "AA-CC", "DD-EE", "FF-GG", "ZZ-ZZ"]
PRODUCT_NUMBERS = [f"P-{number}" for number in range(1, 15)]
START_DATES = [
    *(datetime(year, month, 1) for year in (2021, 2023, 2024) for month in (3, 9)),
    datetime(2023, 3, 1, 23, 59, 59),
    datetime(2023, 3, 2, 0, 0, 0, 500),
    None,
]
BAD_DATES = [
    0,
    None,
    -20230101,
    5489,
    2023011,
    202301011,
    20230230,
    20231301,
    20230100,
    2**31 - 1,
    -(2**31),
]
BOUNDARY_DATES = [
    10000101,
    15821010,
    18991231,
    19000101,
    20240229,
    20500101,
    20500102,
    99991231,
]
BAD_MEASURES = [None, 0, -1, -7, 70_000]

CATEGORY_ROWS = [
    ("AA_BB", "Packs", "Duffels", "Yes"),
    ("AA_CC", "Packs ", " Liners", "no"),
    ("DD_EE", "Lighting", None, "No"),
    ("DD_EE", "Lighting", "Beacons", " No"),
    ("FF_GG", None, "Maps", None),
    ("YY_YY", "Unused", "", "Yes"),
    (None, "Lost", "Lost", "Yes"),
]

# Values that replace a field or an entire line in a malformed CSV file.
BAD_FIELDS = [
    *(
        " 5",
        "5 ",
        "+5",
        "-0",
        "007",
        "5.0",
        "1e3",
        '"5"',
        "NULL",
        "٥",
        "2147483648",
        "9223372036854775808",
        "-",
    ),
    *(
        "2023-02-30",
        "2023-1-5",
        "05/01/2023",
        "0000-01-01",
        "2023-01-05 ",
        "2023-01-05T10:00:00",
    ),
    *(
        "2023-01-05 24:00:00",
        "2023-01-05 10:00",
        "2023-01-05 10:00:00",
        '"',
        "\\",
        "a\rb",
        "a\x00b",
        "#",
        "\t",
    ),
]
BAD_LINES = [
    "",
    "   ",
    " \r",
    "\r",
    "\r\r",
    "\t",
    ",",
    '"open',
    "\ufeffid,name",
    "#,#,#",
    "a," * 9,
    "\x00",
]


def _generate_customers(random: Random, count: int) -> list[tuple]:
    choice = random.choice
    rows = []
    for _ in range(count):
        customer_id = choice([*CUSTOMER_IDS, None, 1, 1, 1])
        default_number = CUSTOMER_NUMBERS[(customer_id or 0) % len(CUSTOMER_NUMBERS)]
        number = choice(
            [default_number] * 8
            + [choice(CUSTOMER_NUMBERS), f" {default_number.lower()}", "", None]
        )
        rows.append(
            (
                customer_id,
                number,
                choice(FIRST_NAMES),
                choice(LAST_NAMES),
                choice(CODES),
                choice(CODES),
                choice(CREATE_DATES),
            )
        )
    return rows + rows[:5]


def _generate_products(random: Random) -> list[tuple]:
    choice = random.choice
    keys = [
        f"{CATEGORY_PREFIXES[i % len(CATEGORY_PREFIXES)]}-{number}"
        for i, number in enumerate(PRODUCT_NUMBERS[:-1])
    ]
    keys += ["DD-EE-P-1", "AA-BB-", "AA-BB-", "AB", "", None]
    rows = [
        (
            choice([*range(1, 60), None]),
            choice(keys),
            choice(["Crag Tent", " Crag Tent", "Dash Kayak ", "", None, "N" * 60]),
            choice([5, 12, 40, 0, -1, None]),
            choice(["M", "R", "S", "T", " t", "Road", "", None]),
            choice(START_DATES),
            choice([*START_DATES, datetime(2023, 8, 31)]),
        )
        for _ in range(70)
    ]
    return rows + rows[:4]


def _date_to_int(day: date) -> int:
    return int(f"{day:%Y%m%d}")


def _generate_order_lines(
    random: Random, order_number: str | None, order_date: date, customer_id: int | None
) -> list[tuple]:
    choice = random.choice

    def maybe_corrupt(value: object, dirty_values: list) -> object:
        return choice(dirty_values) if random.random() < 0.12 else value

    lines = []
    for _ in range(choice([1, 1, 2, 3, 5, 9])):
        quantity, price = choice([1, 1, 2, 3]), maybe_corrupt(
            choice([20, 21, 25]), [2, 250]
        )
        dates = [
            _date_to_int(order_date + timedelta(days))
            for days in (0, choice([-1, 0, 3, 3, 20]), 12)
        ]
        lines.append(
            (
                order_number,
                maybe_corrupt(
                    choice(PRODUCT_NUMBERS), [None, "", " p-2", "P-3 ", "P-404"]
                ),
                maybe_corrupt(customer_id, [None, 404, 2]),
                *(maybe_corrupt(value, BAD_DATES + BOUNDARY_DATES) for value in dates),
                *(
                    maybe_corrupt(value, BAD_MEASURES)
                    for value in (quantity * price, quantity, price)
                ),
            )
        )
    return lines


def _generate_sales(random: Random, order_ids: range) -> list[tuple]:
    lines = []
    for order_id in order_ids:
        order_date = date(2024, 12, 31) - timedelta(
            random.randrange(random.choice([60, 60, 1200]))
        )
        order_number = random.choice(
            [f"SO{order_id}"] * 12 + [f"so{order_id} ", "", None]
        )
        lines += _generate_order_lines(
            random, order_number, order_date, random.choice([*CUSTOMER_IDS, 1, 1, 1, 1])
        )
    return lines + random.sample(lines, len(lines) // 20)


def _generate_outage_sales(count: int) -> list[tuple]:
    """Generate one day of sales in which every customer ID is null."""
    return [
        (f"SO-{order_id}", "P-1", None, 20250102, 20250105, 20250114, 20, 1, 20)
        for order_id in range(count)
    ]


def _generate_erp_ids(
    random: Random, common_formats: list[str], count: int
) -> list[str | None]:
    formats = common_formats * 4 + ["nas{}", "NASNAS{}", " {}", "-{}-"]
    return [
        random.choice(formats).format(random.choice([*CUSTOMER_NUMBERS, "KN99", ""]))
        for _ in range(count)
    ] + [None, None]


def _generate_csv_lines(random: Random, tables: dict[str, list[tuple]]) -> list[tuple]:
    """Generate lines for two CSV files per table (the second with CRLF endings) and one file of an unknown extract."""
    extract_lines = [(0, 1, "returns", "a,b"), (0, 2, "returns", "1,2,3")]
    for table_index, (table, extract) in enumerate(EXTRACTS.items()):
        header = ",".join(BRONZE_SCHEMAS[table].names)
        rows = [
            ["" if value is None else str(value).split(".")[0] for value in row]
            for row in tables[table]
        ]
        for field in BAD_FIELDS:
            corrupt_row = list(random.choice(rows))
            corrupt_row[random.randrange(len(corrupt_row))] = field
            rows.append(corrupt_row)
        lines = [",".join(row) for row in rows] + BAD_LINES + [header]
        random.shuffle(lines)
        for part, ending in enumerate(["", "\r"]):
            file_lines = [
                header.upper() if part else f"\ufeff{header}",
                *lines[part::2],
            ]
            extract_lines += [
                (2 * table_index + part + 1, line_no, extract, text + ending)
                for line_no, text in enumerate(file_lines, 1)
            ]
    return random.sample(extract_lines, len(extract_lines))


def generate_dirty_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    random = Random(seed)
    customers = _generate_customers(random, 110)
    sales = _generate_sales(random, range(220)) + _generate_outage_sales(12)
    birthdates = BIRTHDATES * 3 + LATE_BIRTHDATES
    choice = random.choice
    retained_customers = [row for row in customers if row[0] not in (3, 4, 5)]
    tables = {
        CUSTOMERS: customers,
        PRODUCTS: _generate_products(random),
        SALES: sales,
        DEMOGRAPHICS: [
            (cid, choice(birthdates), choice(CODES))
            for cid in _generate_erp_ids(random, ["NAS{}", "{}"], 45)
        ],
        LOCATIONS: [
            (cid, choice(COUNTRIES))
            for cid in _generate_erp_ids(random, ["{}-", "{}"], 35)
        ],
        CATEGORIES: CATEGORY_ROWS,
        NEXT_CUSTOMERS: retained_customers
        + _generate_customers(random, 10)
        + [(0, *[None] * 6)],
        NEXT_SALES: _generate_sales(random, range(200, 240))
        + [line for line in sales if line[0] in ("SO1", "SO2")],
    }
    tables[EXTRACT_LINES] = _generate_csv_lines(random, tables)
    new_product = (70, "DD-EE-P-404", "Beacon", 9, "S", None, None)
    tables[NEXT_PRODUCTS] = [
        *tables[PRODUCTS][25:],
        *_generate_products(random)[:20],
        new_product,
    ]
    tables[LATE_CUSTOMERS] = [
        (choice([404, 404, 77, row[0]]), *row[1:])
        for row in _generate_customers(random, 12)
    ]
    return tables
