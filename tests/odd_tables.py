"""Generators for small raw tables with many ties, boundary values and malformed records.

All data, including the corrupted text, is synthetic. Timestamps cluster around midnight, time slot
boundaries and the hour that daylight saving skips, with gaps on either side of every threshold.
Keys are skewed: one IP address and one subscriber each account for about a third of the lines.
"""

from datetime import date, datetime, timedelta
from ipaddress import IPv4Address
from random import Random

from tests.support import log_line, make_network_line, make_position_line, write_parquet

SITE_URL = "https://www.site.example"
DAYS = [date(2024, 3, day) for day in (2, 3, 9, 10, 11)]
GAP_SECONDS = [
    0,
    0,
    0,
    1,
    1,
    59,
    60,
    61,
    299,
    300,
    301,
    1799,
    1800,
    1801,
    3599,
    3600,
    3601,
]
OUTLIER_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(1970, 1, 1),
    datetime(2037, 1, 19, 3),
]
LINE_SEPARATOR = "\N{LINE SEPARATOR}"

IP_ADDRESSES = [
    *(
        f"10.0.{third}.{fourth}"
        for third in (0, 1, 2, 3)
        for fourth in (0, 7, 100, 255)
    ),
    *(
        "010.000.000.007",
        "0.0.0.0",
        "255.255.255.255",
        "200.1.1.1",
        "10.2.0.1",
        "10.0.0.256",
    ),
    *(
        "1.2",
        "1..2.3.4",
        "1.2.3.4.5",
        "10.x.3.4",
        "-1.+2.3.4294967296",
        "::1",
        "-",
        "१.2.3.4",
    ),
    f"10.0.0.7{LINE_SEPARATOR}",
]
REQUESTS = [
    *(
        "/",
        "/",
        "/?a=1",
        "/register",
        "/register?x",
        "/register/confirm",
        "/register/confirm",
    ),
    *(f"/{section}/{n}.html" for section in "ab" for n in range(7)),
    *(
        "/A/1.html",
        "/a//../c/",
        "/static/x.png",
        "?a=1?b",
        "*",
        '/quo"te',
        "/Ａ",
        "/📱",
        "x.html",
    ),
]
REFERERS = [
    *(
        "-",
        "-",
        "",
        "http://",
        "x.example/p",
        "HTTP://X.EXAMPLE:8/",
        "a+b.c://y_z.example#f",
    ),
    *(f"{SITE_URL}{request}" for request in REQUESTS),
    *(
        f"{SITE_URL}/a/1.html#top?x",
        f"{SITE_URL}/orphan",
        SITE_URL,
        "tab\there",
        "1x://odd",
    ),
    *(
        f"http://find.example/s{query}"
        for query in (
            *(
                "?q=Big++Cat",
                "?a=1&q=+big%20cat+&q=no",
                "?q=&q=second",
                "?aq=1",
                "#?q=hidden",
            ),
            *(
                "?q=%C3%89%2B%2541",
                "?q=%ff",
                "?q=100%",
                "?q=%+1",
                "?q=%ef%bf%bd",
                "?a?q=no",
            ),
            *("?q=%ED%A0%80", "?q=%E6%BE", "?q=É#x", "?&q=a?b", "?q=+", "?q=%09x"),
        )
    ),
]
USER_AGENTS = [
    "Aa/1.0 (Desk; Os 1)",
    " Aa/2",
    "aa",
    "",
    "-",
    "/x",
    "Bot/1\t2",
    f"A{LINE_SEPARATOR}$1\\",
]
RESPONSE_SIZES = [
    0,
    1,
    100,
    100,
    65535,
    65536,
    2**31 - 1,
    2**31,
    -1,
    -(2**31),
    "+5",
    "007",
    "-",
    "1.5",
    "٣",
]
VISITED_URLS = ["a.example", "HTTP://A.Example:8/x", "É.example", "b", "c", "/", ""]
BAD_LOG_TIMES = [
    *("", "30/Feb/2024:01:00:00", "09/mar/2024:01:00:00", "09/Mar/2024:24:00:00 +0000"),
    *("9/Mar/2024:01:00:00", "09/Mar/2024:01:00:60"),
    *("09/Mar/2024:01:00:00+0", "09/Xyz/2024:01:00:00"),
]
BAD_FEED_TIMES = [
    "",
    "2024-02-30 01:00:00",
    "2024-03-09T01:00:00",
    "2024-03-09 01:00:00 ",
    "2024",
]


def generate_timestamps(rng, count):
    """Yield timestamps that start at or just before a boundary and advance by edge-case gaps."""
    start = datetime.combine(rng.choice(DAYS), datetime.min.time())
    timestamp = start + timedelta(
        hours=rng.choice([0, 2, 9, 17]), seconds=-rng.choice(GAP_SECONDS)
    )
    for _ in range(count):
        yield rng.choice(OUTLIER_TIMESTAMPS) if rng.random() < 0.01 else timestamp
        timestamp += timedelta(seconds=rng.choice(GAP_SECONDS))


def pick_file_date(rng, timestamp):
    on_time_date = next((day for day in DAYS if day >= timestamp.date()), DAYS[0])
    return on_time_date if rng.random() < 0.8 else rng.choice(DAYS)


def access_log(rng):
    choice = rng.choice
    events = []
    for _ in range(220):
        address = "10.0.0.7" if rng.random() < 0.3 else choice(IP_ADDRESSES)
        for timestamp in generate_timestamps(rng, rng.randint(1, 10)):
            logged_time = choice(BAD_LOG_TIMES) if rng.random() < 0.03 else timestamp
            fields = (
                choice(REQUESTS),
                choice([200, 200, 404, 500]),
                choice(RESPONSE_SIZES),
                choice(REFERERS),
            )
            line = log_line(address, logged_time, *fields, choice(USER_AGENTS))
            events.append((timestamp, line + choice(["", " x"])))
    midnight = datetime(2024, 3, 10)
    for second in range(-45, 45, 3):
        timestamp = midnight + timedelta(seconds=second)
        events.append((timestamp, log_line("10.0.1.9", timestamp, choice(REQUESTS))))
    for seconds_late in (0, 1):
        touch_time = datetime(2024, 3, 2, 12)
        conversion_time = touch_time + timedelta(days=7, seconds=seconds_late)
        events.append(
            (
                touch_time,
                log_line(
                    f"10.9.9.{seconds_late}", touch_time, referer="http://week.example"
                ),
            )
        )
        events.append(
            (
                conversion_time,
                log_line(
                    f"10.9.9.{seconds_late}", conversion_time, "/register/confirm"
                ),
            )
        )
    link_chain = ["/", *(f"/deep/{n}" for n in range(20))]
    for source, target in zip(link_chain, link_chain[1:]):
        events.append(
            (
                midnight,
                log_line(time=midnight, request=target, referer=SITE_URL + source),
            )
        )
    events += [
        (midnight, line) for line in (None, "", " ", "garbage", events[0][1][:-12])
    ]
    events += rng.sample(events, 150)
    rng.shuffle(events)
    return [
        (
            (index - 40) * 50_000,
            choice(["w1", "w2", None]),
            pick_file_date(rng, timestamp),
            line,
        )
        for index, (timestamp, line) in enumerate(events)
    ]


def generate_address_range(rng):
    begin = int(IPv4Address("10.0.0.0")) + rng.randrange(1024)
    end = begin + rng.choice([-1, 0, 0, 1, 7, 15, 16, 40])
    names = rng.choice(["C1", "C2", " C1", "", None]), rng.choice(["N", "N ", "", None])
    return str(IPv4Address(begin)), str(IPv4Address(end)), *names


def ip_ranges(rng):
    ranges = [generate_address_range(rng) for _ in range(70)]
    ranges += [
        ("0.0.0.0", "9.255.255.255", "Low", None),
        ("010.001.0.0", "10.3.255.255", "unknown", ""),
        ("10.1.0.0", "10.3.255.255", "unknown", None),
        ("200.0.0.0", "201.0.0.0", "Wide", "A"),
        ("200.0.0.1", "200.0.0.1", "Inner", "A"),
        ("200.9.0.0", "200.9.0.1", "Inner", "B"),
        ("255.255.255.255", "255.255.255.255", "汐\t岚", "Top"),
        (None, "1.1.1.1", "X", "X"),
        ("1.1.1.1", "1.1.1.256", "X", "X"),
    ]
    return ranges + rng.sample(ranges, 10)


def ip_range_updates(rng):
    ranges = [generate_address_range(rng) for _ in range(60)]
    ranges += [
        ("9.0.0.1", "10.0.0.9", "Low", ""),
        ("128.0.0.0", "255.255.255.255", "High", None),
    ]
    rng.shuffle(ranges)
    operations = ["set"] * 6 + ["delete", "delete", "SET", None]
    updates = [
        (index - 5, rng.choice(operations), *ip_range)
        for index, ip_range in enumerate(ranges)
    ]
    return updates + rng.sample(updates, 8) + [(999, "set", "junk", None, "X", "X")]


def generate_feeds(rng):
    choice = rng.choice
    position_rows, network_rows = [], []
    for _ in range(130):
        imsi = "007" if rng.random() < 0.3 else str(rng.randrange(30))
        subscribers = [imsi, f"{imsi}b"] if rng.random() < 0.3 else [imsi]
        for timestamp in generate_timestamps(rng, rng.randint(1, 12)):
            loc = choice(
                ["00", "00", "01", "1", *(f"s{(int(imsi) + n) % 9}" for n in range(2))]
            )
            for subscriber in subscribers:
                primary_imei = f"d{subscriber}"
                imei = choice([primary_imei] * 40 + ["", "", "3", f"d{int(imsi) + 1}"])
                event_time = timestamp + timedelta(
                    seconds=choice([0, 300, 301]) * (subscriber != imsi)
                )
                logged_time = (
                    choice(BAD_FEED_TIMES) if rng.random() < 0.02 else event_time
                )
                if rng.random() < 0.6:
                    status = choice([0, 3, "+7", "", "x", 2**31])
                    line = make_position_line(
                        subscriber, loc, logged_time, imei, status
                    )
                    position_rows.append((pick_file_date(rng, event_time), line))
                if rng.random() < 0.5:
                    line = make_network_line(
                        subscriber, loc, logged_time, imei, choice(VISITED_URLS)
                    )
                    network_rows.append((pick_file_date(rng, event_time), line))
    noon = datetime(2024, 3, 9, 12)
    position_rows.append(
        (noon.date(), make_position_line("no device", "00", noon, imei=""))
    )
    six_field_line = f"{network_rows[0][1]}\t"
    malformed_lines = [
        None,
        "",
        " ",
        "\t\t\t\t",
        "a\tb",
        make_position_line("", "1", noon),
        six_field_line,
    ]
    return [
        rows + rng.sample(rows, 40) + [(DAYS[0], line) for line in malformed_lines]
        for rows in (position_rows, network_rows)
    ]


def dwell_lines(rng):
    choice = rng.choice
    durations = [
        "5",
        "5.0",
        " 7 ",
        "-1",
        "+.5",
        "2.",
        "1E2",
        "",
        "NaN",
        "1d",
        "0x1",
        "1,5",
        "9|more",
    ]
    lines = [
        "|".join(
            [
                choice(["u1", "u1 ", ""]),
                choice(["L1", '"L1', ""]),
                choice("ab "),
                choice(durations),
            ]
        )
        for _ in range(150)
    ]
    lines += [
        None,
        "",
        "  ",
        "\t",
        "|",
        "u9",
        "u9|L9||3",
        "u9|L9|a|3",
        "u9|L9|a|3",
        "#u|L|a|1",
    ]
    return [(DAYS[0], line) for line in lines]


def text_lines(rng):
    words = [
        "a",
        "A",
        "a,",
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
        "📱",
        '"',
        "\\n",
        "#",
        "w" * 3000,
    ]
    separators = [" ", "  ", "\t", "\f", "\v", "\N{NO-BREAK SPACE}", LINE_SEPARATOR]
    lines = [
        "".join(
            rng.choice(separators) + rng.choice(words) for _ in range(rng.randrange(8))
        )
        for _ in range(80)
    ]
    return [(f"file{rng.randrange(9)}", line) for line in [*lines, None, " "]]


def ip_range_dump():
    low = bytes([10, 0, 0, 1])
    high = bytes([200, 0, 0, 255])
    name = "汐岚"
    return [
        (1, low, high, "GBK", name.encode("gbk"), name.encode("gbk")[:-1]),
        (2, high, low, "gbk", b" a ", None),
        (3, low, low, "Iso-8859-1", "ëa".encode("latin-1"), b""),
        (4, None, high, "UTF-8", name.encode(), name.encode()[:-1]),
        (5, low[:3], high + b"\0", "x-other", name.encode(), b"\xff"),
        (6, b"", None, None, None, name.encode()),
    ]


def generate_stations(rng):
    town_station_ids = [
        "00",
        "01",
        "1",
        *(f"s{n}" for n in range(8)),
        *(f"t{n}" for n in range(40)),
    ]
    entries = [
        (loc, 48 + rng.random() / 3, 11 + rng.random() / 3)
        for loc in town_station_ids * 2
    ]
    entries += [(f"mast{n}", 0.0, -0.0 if n % 2 else 0.0) for n in range(9)]
    entries += [("east", 10.0, 179.99), ("west", 10.0, -180.0), ("pole", 90.0, 3.0)]
    entries += [
        ("00", None, 1.0),
        ("01", float("nan"), 1.0),
        ("1", 91.0, 1.0),
        ("", 1.0, 1.0),
    ]
    return [(n, *entry) for n, entry in enumerate([*entries, (None, 1.0, 1.0)])][::-1]


def write_all_tables(output_dir, seed=7):
    rng = Random(seed)
    position_rows, network_rows = generate_feeds(rng)
    text_rows = text_lines(rng)
    labels = [True, False, None]
    tables = {
        "access_log": access_log(rng),
        "ip_ranges": ip_ranges(rng),
        "ip_range_updates": ip_range_updates(rng),
        "ip_range_dump": ip_range_dump(),
        "robot_labels": [
            (rng.choice(IP_ADDRESSES), rng.choice(labels), rng.choice(DAYS[:2]))
            for _ in range(70)
        ],
        "position_feed": position_rows,
        "network_feed": network_rows,
        "dwell_lines": dwell_lines(rng),
        "text_lines": text_rows,
        "documents": [
            (index, line and f"{line}\r\nend")
            for index, (_, line) in enumerate(text_rows)
        ],
        "roaming_feed": generate_feeds(rng)[0],
        "stations": generate_stations(rng),
    }
    for name, data in tables.items():
        write_parquet(f"{output_dir}/{name}.parquet", data, name)
