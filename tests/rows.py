"""Small click tables built in tests; every user, page and header here is made up."""

from __future__ import annotations

from clicktrail.schema import FIELDS, RAW, VIDEO_EVENT_KEY

VIDEO = VIDEO_EVENT_KEY

# Agents and headers of the golden tables.
UA = [
    "Mozilla/5.0 (Windows NT 6.1) AppleWebKit/537.22 (KHTML, like Gecko) Chrome/25.0 Safari/537.22",
    "Mozilla/5.0 (Macintosh) AppleWebKit/536.26 (KHTML, like Gecko) Version/6.0 Safari/536.26",
    "Mozilla/5.0 (X11; Linux x86_64; rv:19.0) Gecko/20100101 Firefox/19.0",
    "Mozilla/5.0 (Windows NT 6.3; Trident/7.0; rv:11.0) like Gecko",
    "Opera/9.80 (Windows NT 6.1) Presto/2.12 Version/12.14",
    "Chrome/28.0",
    "curl/7.29.0",
    "applewebkit/537.22",
]
LG = [
    "en-US,en;q=0.8",
    "pt-BR,pt;q=0.8,en-US;q=0.6,en;q=0.4",
    "de,en-US;q=0.7,en;q=0.3",
    "es-ES",
    "fr",
    "ZH-cn, zh;q=0.9, *;q=0.1",
    "es-419,es;q=0.9,en;q=0",
]


def click(key=VIDEO, username=None, page_url=None, user_agent=None, language=None, timestamp="1362096000", **rest):
    row = dict.fromkeys(FIELDS)
    row.update(key=key, username=username, page_url=page_url, user_agent=user_agent, language=language,
               timestamp=timestamp, **rest)
    return tuple(row[name] for name in FIELDS)


def clicks(spark, rows):
    return spark.createDataFrame(rows, RAW)


def golden(spark):
    """The eleven-row golden table: three users, three lectures and one anonymous view."""
    rows = [
        click(VIDEO, "ann", "/lecture/1", UA[0], LG[0]),
        click(VIDEO, "ann", "/lecture/1", UA[0], LG[0]),
        click(VIDEO, "ann", "/lecture/1", UA[1], LG[0]),
        click(VIDEO, "ann", "/lecture/2", UA[1], LG[0]),
        click(VIDEO, "bob", "/lecture/2", UA[2], LG[1]),
        click("pageview", "bob", "/lecture/1", UA[2], LG[1]),
        click("pageview", "bob", "/lecture/3", UA[2], LG[1]),
        click(VIDEO, "cy", "/lecture/3", UA[3], LG[3]),
        click("pageview", "cy", "/lecture/3", UA[3], LG[3]),
        click("pageview", "cy", "/lecture/1", UA[4], LG[2]),
        click(VIDEO, None, "/lecture/2", None, None),
    ]
    return clicks(spark, rows)
