"""A small dataset of edge cases that the jobs must handle. All data, including the malformed text, is synthetic."""

import math
import random

from tests.support import make_landing_rows

MAX_BIGINT = 2**63 - 1
USERS = [*range(1, 41), 232, 575, 5_000_000_001, MAX_BIGINT, -7]
MOVIES = [*range(1, 41), 390, 471, 5_000_000_002, MAX_BIGINT, -3]
TITLES = [
    "Plain (1995)",
    "Été, Un (1998)  ",
    'The "Third" (2001)',
    "Twin (2005)",
    "Serial (2001-2003)",
    "Ancient (0042)",
    "Broken (1999)\n",
    "Wide (１９９９)",
    "back\\slash\\",
    "",
    None,
]
GENRES = [
    "Drama",
    "Action|Comedy",
    "Drama|Drama",
    "Comedy|",
    " Drama|drama",
    "(no genres listed)",
    "all",
]
GENRES += ["", "|", None]
TAGS = [
    "Funny",
    " funny ",
    "DÉMODÉ",
    "de\u0301mode\u0301",
    "a,b",
    '"',
    '""',
    "two\nlines",
    "two\r\nlines",
    "end\r",
]
TAGS += [
    "NA",
    "null",
    "#x",
    "\\",
    '\\"',
    "🍿",
    "\uffee",
    "\ttab",
    "\u00a0hard",
    "x" * 9_000,
    " ",
    "",
    None,
]


def build_tables():
    rng = random.Random(5)

    def random_vector():
        return [rng.randrange(0, 1_000) / 999 for _ in range(15)]

    def build_factors(ids):
        base_vector, padding = random_vector(), [0.5] * 14
        edge_cases = [
            base_vector,
            base_vector,
            [2 * x for x in base_vector],
            [0.0] * 15,
            [0.0] * 15,
            [-x for x in random_vector()],
        ]
        edge_cases += [
            None,
            [],
            padding,
            [0.5] * 16,
            *([invalid, *padding] for invalid in (math.nan, math.inf, -math.inf, None)),
        ]
        return list(
            zip(ids, [random_vector(), *edge_cases, *(random_vector() for _ in ids)])
        )

    def random_timestamp():
        return rng.choice(
            [None, 0, 86_399, 86_400, *range(1_200_000_000, 1_260_000_000, 1_900_000)]
        )

    ratings = [
        (user, movie, rng.randint(1, 10) / 2, random_timestamp())
        for user in USERS
        for movie in rng.sample(MOVIES, rng.choice([2, 19, 20, 21, 36, 40, 40, 44]))
    ]
    ratings += [
        (1, rng.choice(MOVIES), rng.randint(1, 10) / 2, random_timestamp())
        for _ in range(600)
    ]
    ratings += rng.sample(ratings, 40)
    ratings += [
        (2, 5, value, 1_300_000_000)
        for value in (None, math.nan, math.inf, 0.0, -1.0, 3.7, 5.5)
    ]
    ratings += [
        (3, 6, 4.0, seconds)
        for seconds in (-1, 9_999_999_999, 10_000_000_000, MAX_BIGINT, -MAX_BIGINT - 1)
    ]
    ratings += [
        (None, 1, 3.0, 5),
        (90, None, 3.0, 5),
        (None, None, None, None),
        (None, 60, 9.0, None),
    ]
    ratings += [(91, 61, 2.5, 7), (4, 777, 4.0, 8), (5, 62, 1.0, 9), (5, 62, 1.0, 9)]

    catalog_ids = [*MOVIES[1:], *range(60, 70)]
    movies = [
        (movie, TITLES[n % len(TITLES)], GENRES[n % len(GENRES)])
        for n, movie in enumerate(catalog_ids)
    ]
    movies += [(70, "Twin (2005)", None), (71, "Twin (2005)", None)]
    tags = [
        (
            rng.choice([1, 2, 3, 4, 99, None]),
            rng.choice([1, 2, 3, 63, None]),
            tag,
            random_timestamp(),
        )
        for tag in TAGS * 12
    ]
    links = [
        (2, "0012345", 1),
        (3, "42", None),
        (4, "123456789", 1),
        (5, "tt1", 2),
        (6, "", 3),
        (7, None, 4),
    ]
    links += [(8, "12\n", 5), (888, "0000001", 6)]
    requests = [
        (
            n,
            rng.choice([*USERS, 1, 1, 92, None]),
            rng.choice([*MOVIES, 777, None]),
            topn,
        )
        for n, topn in enumerate([None, -1, 0, 1, 3, 10, 200, 2**31 - 1] * 15)
    ]

    rating_header = "userId,movieId,rating,timestamp"
    valid_lines = [
        f"{rng.choice(USERS[:-2])},{rng.choice(MOVIES[:-2])},3.5,{random_timestamp() or 1}"
        for _ in range(200)
    ]
    edge_case_lines = [
        "1,2,4,7",
        "1,2,4.0,7",
        '"1","2","04.00","7"',
        "1,2,4.,7",
        "1,2,.5,7",
        "1,2,+4,7",
        "1,2,4e0,7",
    ]
    edge_case_lines += [
        "",
        rating_header,
        "1,2,4.0",
        "1,2,4.0,7,",
        "1;2;4.0;7",
        " 1,2,4.0,7",
        "1,2,4.0,7 ",
        "-1,2,4.0,7",
    ]
    edge_case_lines += [
        "١,2,4.0,7",
        "1,2,NaN,7",
        "1,2,0,7",
        "1,2,5.5,7",
        "1,2,4.0,17000000000",
        '1,"2,4.0,7',
    ]
    edge_case_lines += [
        f"{'9' * 18},2,0.5,{'9' * 10}",
        f"{'1' * 19},2,0.5,7",
        "1,2,4.0,7\n",
    ]
    texts = [
        "plain",
        '"a, b"',
        '"say ""hi"""',
        '""',
        '""""',
        "",
        " spaced ",
        "null",
        "NA",
        "c:\\",
        '"c:\\"',
        "é🍿",
    ]
    texts += [
        'mid"quote',
        '"open',
        '"closed"late',
        ' "padded"',
        '"',
        '"""',
        "a,b",
        '"' + 'x,""' * 5_000 + '"',
    ]
    return {
        "ratings": ratings,
        "movies": movies,
        "tags": tags,
        "links": links,
        "requests": requests,
        "user_factors": build_factors([*USERS[:30], *USERS[40:], 93]),
        "movie_factors": build_factors([*MOVIES[:35], *MOVIES[40:], 65, 999]),
        "ratings_csv": make_landing_rows(
            first=[rating_header, *valid_lines, *edge_case_lines],
            second=["8,8,4.0,8", *valid_lines[:50], *edge_case_lines],
            bare=[rating_header],
        ),
        "movies_csv": make_landing_rows(
            first=[
                "movieId,title,genres",
                *(f"{n},{text},Drama" for n, text in enumerate(texts)),
                "x,A,B",
                ",A,B",
            ],
            second=[
                "movieId,title,genres",
                "2,Plain (1995),Drama",
                "3,,",
                "70,Twin (2005),",
                "500,A,B",
                "500,B,A",
            ],
        ),
        "tags_csv": make_landing_rows(
            only=[
                "userId,movieId,tag,timestamp",
                *(f"1,2,{text},3" for text in texts),
                "1,2,x,",
            ]
        ),
        "links_csv": make_landing_rows(
            only=[
                "movieId,imdbId,tmdbId",
                "1,0000007,008",
                "1,,",
                '2,"",""',
                "3,tt7,1",
                "4,7,1.0",
                ",7,1",
                "5,7",
            ]
        ),
    }
