"""A small edge-case dataset. All data is synthetic, including the malformed files and messages."""

import random
from datetime import datetime, timedelta

from tests.building import at, make_notification

HEADER = "user_id,track_id,listen_time"

SONGS = [
    ("t1", "Alpha", "rock", "Ann", "First", 200_000, 10),
    ("t1", "Alpha", "rock", "Ann", "First", 200_000, 11),
    ("t2", "Beta", "rock", None, None, 100_000, 5),
    ("t2", "Beta", "pop", None, None, 100_001, 5),
    ("t2", "Beta", None, "", "Unknown", None, 5),
    ("t3", "Alpha", "rock", " Ann ; Cal;;Ann", "Covers", 150_000, 1),
    ("t4", 'Say "Hi", \\ Bob', "rock ", "Cal;Dee", " spaced ", 20_000, 2),
    ("t5", "None", "Rock", "Dee;Eve;ann", "Fourth", None, 3),
    ("t6", "", "", ";", "", 0, None),
    ("t7", "two\r\nlines", "stage, screen", "Unknown", "a\nb", -1, None),
    ("t8", None, "électro", "Zoé;Zoe\u0301", "Long", 50_000_000, None),
    ("t9", "\uff5e", "pop", "Fay;Gus;Hal", "Order", 1_000_011, None),
    ("tA", "\U0001f3b5", "pop", "Gus;Hal;Ivy", "Order", 333_333, None),
    ("007", "007", "funk/soul", "Fay", "NA", 30_000, None),
    ("never", "Unplayed", "silence", "Solo", None, 1, None),
    ("", "Empty id", "pop", "Solo", None, 7, None),
    (None, "No id", "jazz", "Ivy;Jo", None, 5, None),
    (None, None, None, None, None, None, None),
]

USERS = [
    ("1", "Ada", "gh"),
    ("1", "Ada", "SE"),
    ("2", "Bo", "GH"),
    ("2", "Bob", None),
    ("3", None, "é"),
    ("3", "NA", None),
    ("4", "", None),
    ("", "Empty id", "se"),
    ("0", "Zero", "SE"),
    (None, "No id", "XX"),
]

TIMES = [
    "2024-06-04 10:00:00",
    "2024-06-04T10:00:00.5Z",
    "2024-06-04T00:30:00.123456+02:00",
    "2024-06-04 23:45:00-00:30",
    "2024-03-10 02:30:00",
    "2024-06-30",
    '"2024-06-05 01:00:00"',
    "2024-02-30 10:00:00",
    "2024-06-04 24:00:00",
    "2024-06-04 10:00:60",
    "2024-06-04 10:00",
    "2024-6-4",
    "2024-06-04Z",
    " 2024-06-04 10:00:00",
    "2024-06-04 10:00:00.1234567",
    "1717495200",
    "",
]

LANDING_FILES = {
    "in/times.csv": "\n".join([HEADER, *(f"1,t2,{time}" for time in TIMES)]),
    "in_times.csv": f"{HEADER}\n2,t1,2024-06-04 11:00:00\n2,t1,2024-06-04 11:00:00\n",
    "in/a b=1.txt": f"\ufeff\r\n\n{HEADER}\r\n\r\n3,t3,2024-06-04 12:00:00\r\n",
    "in/é+%41.csv": 'listen_time,"playlist",user_id,user_id,track_id\n2024-06-04,"a,""b""",4,5,t4',
    "in/ragged.csv": "\n".join(
        [
            f"{HEADER},device",
            "1",
            " ",
            ",,",
            '"",t1,2024-06-04,',
            "1,t1,2024-06-04,tv,x",
            HEADER,
        ]
    ),
    "in/_hidden.csv": f"{HEADER}\n1,t5,2024-06-05",
    ".dot/10:30 [1]*.csv.gz": f"{HEADER}\n1,t9,2024-06-05",
    "in/10:45 {a,b}.csv": f"{HEADER}\n1,t9,2024-06-05",
    "../up//./~/x.csv": f"{HEADER}\n1,tA,2024-06-05",
    "folder/": f"{HEADER}\n1,nowhere,2024-06-06",
    "in/header-only.csv": HEADER,
    "in/empty.csv": "",
    "in/blank.csv": "\ufeff\n\r\n",
    "in/unreadable.csv": None,
    "in/capital.csv": "User_ID,track_id,listen_time\n1,t1,2024-06-04\n",
    "in/padded.csv": "user_id, track_id, listen_time,\n1,t1,2024-06-04\n",
    "in/one-name.csv": f'"{HEADER}"\n1,t1,2024-06-04\n',
}
UNNOTIFIED_FILES = {
    "late/waiting.csv": f"{HEADER}\n1,t1,2024-06-07\n",
    "late/unreadable.csv": None,
}

MESSAGE_BODIES = [
    make_notification(*LANDING_FILES),
    make_notification(
        "in/times.csv", "in/times.csv", "gone.csv", "in", "", "in/a+b%3D1.txt"
    ),
    make_notification("late%2Fwaiting.csv", "100%_x", "%+1", "%C3%A9"),
    make_notification("in/times.csv", bucket="other"),
    make_notification("times.csv", bucket="raw/in"),
    make_notification("in/times.csv")[:-1],
    make_notification("in/times.csv") + "}",
    '{"Records": [{"s3": {"bucket": {"name": "raw"}, "object": {"key": 7}}}]}',
    '{"Records": [{"s3": {"bucket": {"name": "raw"}, "object": {"Key": "a"}}}]}',
    '{"Records": [null]}',
    '{"Records": "[]"}',
    '{"Records": {}}',
    '{"Records": []}',
    '{"Records": null}',
    ' {"records": 1} \n',
    "[{}]",
    "null",
    "upload finished",
    "",
]

EXPORTS = [
    (
        "s/a.csv",
        "songs",
        at(days=31),
        "track_id,track_genre,duration_ms\nt1,jazz,1\nnew,pop,2\n",
    ),
    (
        "s/b.csv",
        "songs",
        at(days=31),
        "\ufeffduration_ms,track_genre,track_id,track_name\r\n"
        " 215000.75 ,rock,t1,None\r\n215000,rock,t1,None\r\n+3,pop,t1,\r\n-2.9,pop,t4, x \r\n"
        '"215,000",pop,t5,"a ""b"""\r\n3:35,pop,,NA\r\n9223372036854775808,pop,t6,1e3\r\n',
    ),
    ("s/c.csv", "songs", at(days=30), "track_id,artists\nt1,Older\nt8,Newer\n"),
    ("s/empty.csv", "songs", at(days=32), ""),
    ("s/unreadable.csv", "songs", at(days=32), None),
    (
        "u/a.csv",
        "users",
        at(days=30),
        'user_name,country,user_id\nNA,GH,01\nNA,SE,01\n"",,1\nX,,\n',
    ),
    ("u/b.csv", "users", at(days=31), "user_id\n2\n1\n"),
]


def listens() -> list[tuple]:
    """Generate five weeks of random listens with edge-case ids, followed by hand-picked cases."""
    rng = random.Random(1)
    user_ids = ["1", "2", "3", "4", "", "00", " 1", "9", None]
    track_ids = [
        *sorted({row[0] for row in SONGS} - {None, "never"}),
        "T1",
        "0t2",
        "7",
        "gone",
        None,
    ]
    rows = []
    for _ in range(900):
        event_time = at(
            days=rng.randrange(35),
            hours=rng.choice([0, 23]),
            seconds=rng.randrange(3600),
        )
        arrival_time = event_time + timedelta(hours=rng.choice([-30, 1, 1, 1, 25, 200]))
        file_no = (arrival_time - at()).days // 3 * 1000
        listen_time = None if rng.random() < 0.03 else event_time
        device = rng.choice(["tv", "", None])
        rows.append(
            (
                rng.choice(user_ids),
                rng.choice(track_ids),
                listen_time,
                device,
                file_no,
                arrival_time,
            )
        )

    microsecond = timedelta(microseconds=1)
    edge_cases = [
        # A gap of exactly 30 minutes, one just over it, and two tracks with the same timestamp.
        ("5", "t1", at(hours=23, minutes=45)),
        ("5", "t2", at(hours=24, minutes=15)),
        ("5", "t3", at(hours=24, minutes=45) + microsecond),
        ("5", "t1", at(hours=24, minutes=45) + microsecond),
        # Gaps on both sides of the skip threshold.
        ("6", "t1", at()),
        ("6", "t3", at(seconds=30) - microsecond),
        ("6", "t1", at(seconds=60) - microsecond),
        # Inactivity periods of seven, eight and many days.
        ("6", "t1", at(days=7)),
        ("6", "t1", at(days=15)),
        ("5", "t1", at(days=33)),
        # Clocks reset to around the Unix epoch, and New York's spring DST gap.
        ("7", "t1", datetime(1970, 1, 1) - microsecond),
        ("7", "t2", datetime(1970, 1, 1, 0, 30)),
        ("7", "t1", datetime(2024, 3, 10, 1, 50)),
        ("7", "t2", datetime(2024, 3, 10, 2, 30)),
        ("7", "t3", datetime(2024, 3, 10, 3, 5)),
    ]
    rows += [(*edge_case, None, 500, at(days=2)) for edge_case in edge_cases]
    # Arrivals just before and exactly at a day's cutoff, and one just before its own event time.
    rows += [
        ("8", "t1", at(days=1), None, 600, at(days=3) - offset)
        for offset in (microsecond, 0 * microsecond)
    ]
    rows += [("8", "t9", at(days=60) + microsecond, None, 700, at(days=60))]
    rows += [(None, None, None, None, 800, at(days=70))] * 2

    source_rows = [row for row in rows if row[4] == 3000]
    for file_no, duplicate_rows in (
        (3001, source_rows),
        (3002, source_rows[::2]),
        (3003, source_rows),
    ):
        rows += [(*row[:4], file_no, at(days=50)) for row in duplicate_rows]
    return rows


def tables() -> dict[str, list[tuple]]:
    landing_files = enumerate((LANDING_FILES | UNNOTIFIED_FILES).items())
    messages = [
        (f"m{n}", at(days=30, hours=n), body) for n, body in enumerate(MESSAGE_BODIES)
    ]
    return {
        "listens": listens(),
        "songs": SONGS,
        "users": USERS,
        "landing_files": [
            ("raw", key, at(days=30 + n // 2), text) for n, (key, text) in landing_files
        ],
        "queue_messages": messages + messages[1:7],
        "catalog_files": EXPORTS,
        "withdrawal_requests": [(file_no, at()) for file_no in (700, 700, 800, -1)],
    }
