"""A small dataset covering the edge cases that the table schemas allow.

All of the data is synthetic, including the deliberately malformed lines and messages.
"""

from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal

import numpy as np

from reelcart.functions.parsing import BYTE_ORDER_MARK as BOM
from reelcart.shop.exports import EXPORTS
from tests.support import make_camera_message, png, ppm

MAX_INT64 = 2**63 - 1

EPOCH_SECONDS = [
    None,
    0,
    -1,
    1800,
    3601,
    1_609_459_199,
    1_609_459_200,
    1_704_067_199,
    1_704_067_200,
    1_719_024_047_000,
    -62_135_596_800,
    -62_135_596_801,
    253_402_300_799,
    253_402_300_800,
    MAX_INT64,
    -MAX_INT64,
]

TIMESTAMPS = [
    None,
    datetime(1500, 2, 28, 12),
    datetime(2023, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 1, 1),
    datetime(2024, 1, 1, 23, 59),
    datetime(2024, 1, 2, 0, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 7, 1),
    datetime(2024, 12, 31, 23, 59, 59),
    datetime(2025, 1, 1),
    datetime(9999, 12, 31, 23, 59, 59),
]

AMOUNTS = [
    None,
    *map(Decimal, ["0.00", "0.01", "-0.02", "9.99", "-130.93", "9999999999999.99"]),
]

RATING_FILES = {
    "clean.txt": [
        f"{n},{movie},{n / 2},{86400 * n}" for n in range(7) for movie in (1, 2)
    ],
    "padded.txt": [" 1 ,\t3, 35e-1 ,+7,surplus", "2,3,.5,007", "2,99,5.,-1"],
    "header.txt": ["user,movie,rating,time", "1,1,4,0"],
    "ignored.txt": ["", "  ", BOM, "# comment", "+1,1,4,0", f"{BOM} 1,1,4,0", ",1,4,0"],
    "mixed.txt": [
        "1::1::4.0::0",
        "2, 1, 4.25, 0",
        "3;1;3;0",
        "4\t1\t2\t0",
        f" {BOM}5,1,1,0\t",
        "1,10",
        "1,x,4",
        "1,10,",
        "1,10,NaN",
        "1,10,1e999",
        "1,10,4d",
        "1,10,0x1p2",
        "1,7.0,4",
        "1,10,\N{FULLWIDTH DIGIT FOUR}",
        f"1,{MAX_INT64 + 1},4",
        f"{MAX_INT64 + 1},{MAX_INT64},4,{-MAX_INT64 - 1}",
        "1x,2,4.0",
        "-3,-4,-1,soon",
        "-----",
        "1:::2::3",
        "1\t\t2\t3",
        "1,\t2,\t3",
    ],
}

MOVIE_LINES = [
    "id,title,genres",
    "1,Old Title,Drama",
    "1,Red, Blue; and\tGreen (2001) ,Drama| Comedy ||Drama",
    "2::Two:: Colons:::Period Costume Piece|(NO Genres Listed)",
    "2,,",
    f"{BOM}3;100%s \N{CLAPPER BOARD};Op\N{LATIN SMALL LETTER E WITH ACUTE}rette|\N{CLAPPER BOARD}",
    "4,Only a title",
    "5",
    "6,,Drama",
    "7,,,",
    "8, a,\t b ,\t",
    "+9,Signed,(no genres listed)",
    "1.0,Not an id,Drama",
]

USER_LINES = [
    "user,gender,age",
    "1,M,17,1,00123",
    "1,X,old,none,",
    "2, female ,18,2",
    "3;m;35;99;z;surplus",
    "4::F::50",
    "4::::2147483648",
    "5,",
    "6",
    f"0,\N{LATIN SMALL LIGATURE FF},-1,{MAX_INT64}",
]

CSV_RECORDS = {
    "customers_csv": [
        "1;A",
        '1;"B; ""b"""',
        "2;",
        ";A",
        "3",
        "",
        "   ",
        '+4;""',
        "5; a ;surplus",
    ],
    "orders_csv": [
        "1;1;2024-01-01 00:00:00;",
        "1;;;2024-01-05 10:00:00",
        "2;x;2024-02-30 00:00:00;2024-03-10 02:30:00",
        "3;;;",
        ";1;2024-01-01 00:00:00;",
        "100;2;2024-06-01 08:00:00;2024-06-03 08:00:00",
        "101;1;2024-06-01",
        "102",
    ],
    "items_csv": [
        "100;1;s;1.50;0;2024-06-02 23:59:00",
        "100;1;s;1.5;0.00;2024-06-03 00:00:00",
        "100;2;007;15e-1;-0.0;",
        "101;2;7;-3;1e30;",
        "1;9;;;;",
        ";1;s;1;1;",
    ],
    "products_csv": ["1;toys", "2;old", "2;", ";lost", f"{MAX_INT64 + 1};huge"],
    "reviews_csv": ["100;5", "100; 4 ", "101;4.5", ";1", "1;"],
}


def _build_text_lines() -> list[tuple]:
    files = [("ratings", name, lines) for name, lines in RATING_FILES.items()]
    files += [("movies", "m.txt", MOVIE_LINES), ("users", "u.txt", USER_LINES)]
    files += [
        (
            "occupations",
            "o.txt",
            ["id,name", "1,Old", "1,Baker,x", "1,", "2::Baker", "3"],
        )
    ]
    for folder, records in CSV_RECORDS.items():
        header = EXPORTS[folder].header
        files.append((folder, "a.csv", [header, *records[:2]]))
        files.append((folder, "b.csv", [header, *records[2:]]))
    lines = [
        (folder, name, line) for folder, name, content in files for line in content
    ]
    return [(10 * index - 50, *line) for index, line in enumerate(lines)]


def _build_frame_lines(pixels: np.ndarray) -> list[tuple]:
    image = ppm(pixels)
    valid_message = make_camera_message(image, 3)
    lines = [
        valid_message,
        valid_message,
        make_camera_message(
            ppm([[(153, 153, 154), (153, 154, 154), (179, 179, 179), (179, 179, 180)]]),
            1,
        ),
        make_camera_message(ppm([[(0, 0, 0)]]), 0, "../..\\up.ppm", timestamp=109.999),
        make_camera_message(
            image, 64, "caf\N{LATIN SMALL LETTER E WITH ACUTE}/", timestamp=110
        ),
        make_camera_message(image, 63, "x" * 300, timestamp=None, lens={"zoom": [1]}),
        make_camera_message(image, -1, "100%s.ppm", timestamp=-0.5),
        make_camera_message(image, -64, "a.ppm.gz", timestamp=253_402_300_799),
        make_camera_message(image, 2**62, timestamp=1e300),
        make_camera_message(image, None),
        make_camera_message(image, 5, None),
        make_camera_message(image, 6, data=None),
        make_camera_message(image, 7, data="QUJD!*"),
        make_camera_message(image, 7, data="QUI"),
        make_camera_message(image, 7, data="QQ==QQ=="),
        make_camera_message(image, 7, data="QUJ\n"),
        make_camera_message(b"", 8),
        make_camera_message(image[:-1], 9),
        make_camera_message(image + b"\n", 10),
        make_camera_message(b"P6\n0 4\n255\n", 11),
        valid_message[:-9],
        valid_message + valid_message,
        valid_message + " trailing",
        f"{valid_message},{valid_message}",
        f"[{valid_message}]",
        f"  {valid_message} ",
        valid_message.replace('"', "'"),
        valid_message.replace("frame_id", "Frame_ID"),
        "{}",
        "null",
        "17",
        "",
        "keep-alive",
    ]
    mask = (pixels[..., 0] > pixels[..., 2]).astype(np.uint8).tobytes()
    return [
        (
            index * 2**40,
            index % 2 if line else 9,
            line,
            mask if line == valid_message else None,
        )
        for index, line in enumerate(lines)
    ]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the edge-case rows, keyed by table name."""
    choice = random.Random(7).choice
    pixels = np.random.default_rng(7).integers(0, 256, (5, 7, 3), np.uint8)
    genres = [
        "Drama|Drama",
        " Drama | drama ||",
        "(No Genres Listed)|War",
        "\tWar",
        "",
        None,
    ]
    titles = ["Same", "Same", None, " 100%d \N{CLAPPER BOARD} ", "", "Six"]
    genders = ["M", "F", "m", " F", "male", "M ", "X", "", None, "\tM"]
    ages = [17, 18, 34, 35, 49, 50, -1, 999, None, 0]
    user_ids = [None, MAX_INT64, *range(12)]
    countries = ["A", "a", " A", "\N{FULLWIDTH DIGIT FOUR}", "\N{CLAPPER BOARD}", None]
    scores = [
        "1",
        "2",
        "5",
        " 4 ",
        "\t4",
        "+3",
        "03",
        "9",
        "-1",
        "4.5",
        "",
        "2147483648",
        None,
    ]
    order_ids = range(1, 34)
    product_ids = [None, *range(1, 9)]
    seller_ids = ["a", "A", "", None]
    return {
        "ratings": [
            (
                choice(user_ids),
                choice(range(8)),
                choice([-1.0, 0.5, 3.25, 4.0, 10.0]),
                choice(EPOCH_SECONDS),
            )
            for _ in range(400)
        ],
        "movies": [*zip(range(6), titles, genres), (50, "Never rated", "Western")],
        "users": [
            (n, genders[n], ages[n], choice([1, 2, 99, None]), None) for n in range(10)
        ],
        "occupations": [(1, "Baker"), (2, "Baker"), (3, "Nobody")],
        "shop_customers": [
            (choice([None, *range(8)]), choice(countries)) for _ in range(16)
        ],
        "shop_orders": [
            (n, choice([None, *range(10)]), choice(TIMESTAMPS), choice(TIMESTAMPS))
            for n in range(30)
        ],
        "order_items": [
            (
                choice(order_ids),
                choice(product_ids),
                choice(seller_ids),
                choice(AMOUNTS),
                choice(AMOUNTS),
                choice(TIMESTAMPS),
            )
            for _ in range(45)
        ]
        * 2,
        "products": [(n, choice(["toys", "Toys", None])) for n in range(7)],
        "order_reviews": [
            (choice([None, *order_ids]), choice(scores)) for _ in range(60)
        ],
        "text_lines": _build_text_lines(),
        "frame_lines": _build_frame_lines(pixels),
        "image_files": [
            ("a/_DSC 1:2%20+.png", TIMESTAMPS[6], png(pixels)),
            ("a/empty.jpg", TIMESTAMPS[3], b""),
        ],
    }
