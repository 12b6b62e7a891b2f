"""A worked example with hand-computed expected results. All names are fictional."""

from datetime import date

USERS = """\
user_id,user_name,country
1,Ada,GH
1,Ada,SE
2,Bo,GH
3,Cy,SE
"""

SONGS = """\
track_id,track_name,track_genre,artists,album_name,duration_ms,popularity
t1,Alpha,rock,Ann,First,200000,10
t1,Alpha,rock,Ann,First,200000,11
t2,Beta,rock,,,100000,5
t2,Beta,pop,,,100000,5
t3,Alpha,rock,Cal,Covers,150000,1
t4,"Say ""Hi"", Bob",rock,Dee,Third,50000,2
t5,None,rock,Eve,Fourth,,3
"""

FIRST_FILE = """\
user_id,track_id,listen_time
1,t1,2024-06-25 00:00:00
1,t1,2024-06-25 00:00:00
2,t2,2024-06-25 09:00:00
3,t3,2024-06-25 10:00:00
3,t4,2024-06-25 11:00:00
2,t5,2024-06-25 12:00:00
9,t9,2024-06-25 23:59:59
,t1,2024-06-26 00:00:00
1,t5,not-a-time
"""

SECOND_FILE = """\
track_id,listen_time,user_id,device
t1,2024-06-25 20:00:00,1,web
t3,2024-06-25 21:00:00,4,phone
"""

DAY = date(2024, 6, 25)
NEXT_DAY = date(2024, 6, 26)

# Expected results for the first file, in output order.
GENRE_STATS = [
    (None, "rock", 1, 1, None, None),
    (DAY, None, 1, 1, None, None),
    (DAY, "pop", 1, 1, 100000, 100000.0),
    (DAY, "rock", 6, 3, 700000, 233333.33333),
    (NEXT_DAY, "rock", 1, 0, 200000, 0.0),
]
TOP_SONGS = [
    (None, "rock", "None", 1, 1),
    (DAY, None, None, 1, 1),
    (DAY, "pop", "Beta", 1, 1),
    (DAY, "rock", "Alpha", 3, 1),
    (DAY, "rock", "Beta", 1, 2),
    (DAY, "rock", "None", 1, 3),
    (NEXT_DAY, "rock", "Alpha", 1, 1),
]


def expected_final_results(scope: str) -> tuple[list[tuple], list[tuple]]:
    """Return genre stats and top songs after loading the second file. Only rock on `DAY` changes."""
    rock_stats, top_song_plays = {
        "file": ((2, 2, 350000, 175000.0), 2),
        "day": ((8, 4, 1050000, 262500.0), 5),
    }[scope]
    return (
        [*GENRE_STATS[:3], (DAY, "rock", *rock_stats), *GENRE_STATS[4:]],
        [*TOP_SONGS[:3], (DAY, "rock", "Alpha", top_song_plays, 1), *TOP_SONGS[4:]],
    )
