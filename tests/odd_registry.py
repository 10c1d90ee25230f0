"""A small registry dataset covering many edge cases. All names, accounts and malformed values are synthetic."""

from __future__ import annotations

import datetime as dt
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.functions.times import date_range
from tallyhouse.models.declarations import MODELS
from tests.support import day

TEXTS = [
    None,
    "",
    " ",
    "NULL",
    'say "hi", twice',
    "a\nb",
    "a\r\nb\r",
    "ends in \\",
    '\\"',
    "\t語 🦀 ",
    "#1",
    '""',
]
TEXTS += ["a\rb", "\r", "a\0b", "\ufeffa\u2028b\x85"]
NUMBERS = [
    *(
        "0.0.0",
        "0.0.3",
        "0.0.4",
        "0.1.0",
        "0.1.7",
        "0.9.0",
        "0.10.0",
        "1.0.0",
        "1.2.0",
        "1.2.9",
        "1.10.1",
        "2.0.0",
    ),
    *(
        "1.0.0-alpha",
        "1.0.0-alpha.2",
        "1.0.0-alpha.10",
        "1.0.0-alpha.next",
        "1.0.0-1",
        "1.0.0-a-b",
        "2.1.0-rc.1",
    ),
    *("01.2.3", "1.0.0-01", " 1.0.0", "1.2", "1.2.3.4", "99999999999999999999.0.0"),
]
REQUIREMENTS = [
    *(
        "*",
        "^0",
        "^0.0",
        "^0.0.3",
        "^0.1",
        "0.1.2",
        "^1",
        "^1.2",
        "1",
        "~1",
        "~1.2",
        "~0.1.3",
        "=1.2",
        "=1.2.9",
        "1.*",
    ),
    *(
        "1.2.*",
        ">1",
        ">1.2",
        ">=0.9",
        "<1",
        "<=1.2",
        "<0.0.0",
        ">= 1.0 , <2",
        ">1, <1",
        "*, <1.10",
        "^01.02",
    ),
    *(
        "^1.0.0-alpha.2",
        "=1.0.0-alpha",
        ">=2.1.0-rc.0",
        "",
        "1,",
        "=1.*",
        "1.*.*",
        "latest",
        "^1.2.3.4",
    ),
]
TARGETS = [None] * 8 + [
    "cfg(unix)",
    "cfg(windows)",
    'cfg(all(unix, not(target_os = "x")))',
    "x86_64-pc-windows-msvc",
]
LICENSES = [
    None,
    "",
    " MIT ",
    "mit/MIT",
    "(MIT OR Apache-2.0) AND Zlib",
    "GPL+ WITH x OR\tMIT",
    "with with a",
    "or",
]
NAMES = [
    *(
        "carto",
        "Carto",
        "carto_json",
        "carto-json",
        "cartojson",
        "catro",
        "cart",
        "ccarto",
        "cartö",
        "car🦀o",
    ),
    *("a", "b", "Claude-Bot", "claude_bot", "claude-bot "),
]
CATEGORIES = [
    "Web",
    "Web::Http",
    "Web::Http::Client",
    "Webs",
    "web::x",
    "Web:::Odd",
    "Web:",
    "Lone::Child",
    "Web",
]
FEATURES = ["default", "std", "Std", "io", "fs", "é", "z"]
LARGE_INT = 2**40


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows for each export table, keyed by table name."""
    rng = random.Random(seed)
    crate_ids = [-3, *range(1, 25), 63, 64, 65, LARGE_INT]
    crate_names = dict(zip(crate_ids, NAMES + [f"pkg{i}" for i in range(99)]))
    version_ids = [*range(1, 180), LARGE_INT + 1]
    crate_id_pool = crate_ids + [777]
    version_id_pool = version_ids + list(range(900, 940))

    def random_timestamp() -> str:
        date = rng.choice(
            [
                "2023-12-31",
                "2024-03-10",
                "2024-06-30",
                "2024-11-03",
                "2024-11-30",
                "2025-01-20",
            ]
        )
        time = rng.choice(["00:00:00", "01:30:00.5", "02:30:00", "23:59:59.999999"])
        return f"{date} {time}{rng.choice(['', '+00', '-08', '+05:30', '+13'])}"

    def random_items(items: list, max_size: int) -> list:
        return rng.choices(items, k=rng.randint(0, max_size))

    def random_set_literal(items: list[str]) -> str:
        return "{" + ",".join(random_items(items + ["", " io "], 3)) + "}"

    dependencies = [
        {
            "id": i,
            "version_id": rng.choice(version_ids + [900]),
            "crate_id": rng.choice(
                crate_id_pool if rng.random() < 0.2 else crate_ids[:6]
            ),
            "req": rng.choice(REQUIREMENTS + ["*"] * 10),
            "kind": rng.choice([0, 0, 0, 0, 0, 1, 2, 3, -1]),
            "optional": rng.choice("tf"),
            "default_features": rng.choice("ttf"),
            "features": random_set_literal(FEATURES),
            "explicit_name": rng.choice([None, None, None, "alias"]),
            "target": rng.choice(TARGETS),
        }
        for i in range(1200)
    ]

    def random_features_json(version_id: int) -> str | None:
        version_deps = [row for row in dependencies if row["version_id"] == version_id]
        dep_names = [
            row["explicit_name"] or crate_names.get(row["crate_id"], "gone")
            for row in version_deps
        ]
        templates = ["{}", "dep:{}", "{}/io", "{}?/fs", "{}?/z"]
        entries = FEATURES * 2 + [
            template.format(name) for name in dep_names for template in templates
        ]
        valid_json = json.dumps(
            {name: random_items(entries, 5) for name in FEATURES if rng.random() < 0.8}
        )
        return rng.choice(
            [valid_json] * 12 + [None, "", "{}", '{"default": [', "{'default': []}"]
        )

    versions = [
        {
            "id": version_id,
            "crate_id": rng.choice(crate_id_pool + crate_ids[:6] * 3),
            "num": (version_num := rng.choice(NUMBERS)) + rng.choice(["", "+b-1"]),
            "num_no_build": version_num,
            "yanked": rng.choice("tffff"),
            "created_at": random_timestamp(),
            "updated_at": random_timestamp(),
            "published_by": rng.choice([None, 1, 2, 3, rng.randint(4, 50)]),
            "downloads": rng.choice([0, 5, LARGE_INT]),
            "crate_size": rng.choice([None, 0, -1, 900, 50_000]),
            "license": rng.choice(LICENSES),
            "description": rng.choice(TEXTS),
            "edition": rng.choice([None, 0, 2018, 2021]),
            "has_lib": rng.choice([None, "t", "f", "T", "yes"]),
            "features": random_features_json(version_id),
            "keywords": rng.choice(
                [None, random_set_literal(["cli", "CLI", "web", "é"])]
            ),
        }
        for version_id in version_ids
    ]
    crates = [
        {
            "id": crate_id,
            "name": name,
            "created_at": rng.choice(
                [None, random_timestamp(), "2020" + random_timestamp()[4:]]
            ),
            "updated_at": rng.choice([None, random_timestamp()]),
            **{
                column: rng.choice(TEXTS)
                for column in ("description", "homepage", "readme", "repository")
            },
            "max_upload_size": rng.choice([None, LARGE_INT]),
            "downloads": rng.choice(
                [None, 0, 99_999, 100_000, 100_000, 200_000, LARGE_INT]
            ),
            "default_version_id": rng.choice(
                [row["id"] for row in versions if row["crate_id"] == crate_id] * 4
                + [None, 1, 900]
            ),
            "num_versions": rng.choice([None, 0, 3, 4]),
        }
        for crate_id, name in crate_names.items()
    ]
    archive_days = set(date_range(day("2024-09-25"), day("2024-11-23"))) - {
        day("2024-09-27"),
        day("2024-11-15"),
    }
    return {
        "raw_crates": crates,
        "raw_versions": versions,
        "raw_dependencies": dependencies,
        "raw_version_downloads": [
            {
                "version_id": rng.choice(version_id_pool + [1] * 60),
                "downloads": rng.choice([None, -1, 0, 3, 140, 2**33]),
                "date": date,
            }
            for date in date_range(day("2024-11-20"), day("2025-02-17"))
            for _ in range(12)
        ]
        + [{"version_id": 1, "downloads": None, "date": dt.date(2024, 11, 18)}],
        "download_archives": [
            {
                "version_id": rng.choice(version_id_pool + [1] * 99),
                "downloads": rng.choice([-9, 0, 3, 3]),
                "file_name": f"{date}.csv",
            }
            for date in sorted(archive_days)
            for _ in range(8)
        ],
        "raw_crate_owners": [
            {
                "crate_id": rng.choice(crate_id_pool),
                "owner_id": rng.randint(1, 12),
                "owner_kind": rng.choice([0, 0, 1, 2]),
                "created_at": random_timestamp(),
            }
            for _ in range(45)
        ]
        * 2,
        "raw_users": [
            {
                "id": i,
                "gh_id": rng.choice([-1, 0, 5]),
                "gh_login": rng.choice("ab"),
                "gh_avatar": rng.choice(TEXTS),
            }
            for i in range(1, 9)
        ],
        "raw_teams": [
            {
                "id": i,
                "login": login,
                "github_id": i // 2,
                "org_id": rng.choice([None, 1]),
                "name": rng.choice(TEXTS),
            }
            for i, login in enumerate(
                ["p:org:team", "p::team", "plain", "p:org", "p:o:t:u"], 1
            )
        ],
        "raw_categories": [
            {
                "id": i,
                "category": name,
                "slug": f"s{i}",
                "path": f"p{i}",
                "crates_cnt": rng.choice([None, 0, 4]),
                "created_at": random_timestamp(),
            }
            for i, name in enumerate(CATEGORIES)
        ],
        "raw_keywords": [
            {
                "id": i,
                "keyword": keyword,
                "crates_cnt": rng.randint(0, 9),
                "created_at": random_timestamp(),
            }
            for i, keyword in enumerate(["cli", " CLI ", "web", "É", " ", "unused"])
        ],
        "raw_crates_categories": [
            {
                "crate_id": rng.choice(crate_id_pool),
                "category_id": rng.choice([0, 0, 0, 1, 2, 3, 5, 7, 8, 99]),
            }
            for _ in range(70)
        ],
        "raw_crates_keywords": [
            {
                "crate_id": rng.choice(crate_id_pool),
                "keyword_id": rng.choice([0, 1, 2, 3, 4, 99]),
            }
            for _ in range(70)
        ],
    }


def with_previous_dump(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Add a previous snapshot of crates and versions that differs by inserts, deletes and updates."""
    overrides = [
        {},
        {},
        {"yanked": "t"},
        {"license": ""},
        {"license": None},
        {"downloads": 5},
        {"crate_size": 1},
    ]
    versions = [
        row | overrides[row["id"] % len(overrides)]
        for row in tables["raw_versions"]
        if row["id"] % 11
    ]
    deleted = [row | {"id": 900 + i} for i, row in enumerate(versions[:9])]
    return tables | {
        "earlier_crates": tables["raw_crates"][:10],
        "earlier_versions": versions + deleted,
    }


def write_export(export_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write a Parquet export. Omitted tables are empty, and omitted columns are null."""
    schemas = {f"raw_{model.source}": model.column_types for model in MODELS}
    for excluded_table in (
        "raw_crate_downloads",
        "raw_default_versions",
        "raw_reserved_crate_names",
    ):
        del schemas[excluded_table]
    schemas["raw_crates"] |= {
        "downloads": "bigint",
        "default_version_id": "bigint",
        "num_versions": "bigint",
    }
    schemas["download_archives"] = {
        "version_id": "bigint",
        "downloads": "bigint",
        "file_name": "string",
    }
    schemas |= {
        "earlier_crates": schemas["raw_crates"],
        "earlier_versions": schemas["raw_versions"],
    }
    arrow_types = {"bigint": pa.int64(), "date": pa.date32()}
    for name, column_types in schemas.items():
        schema = pa.schema(
            {
                column: arrow_types.get(dtype, pa.string())
                for column, dtype in column_types.items()
            }
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            export_dir / f"{name}.parquet",
        )
    return str(export_dir)
