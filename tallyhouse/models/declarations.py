"""The 14 staging models, shared by staging, constraints, data tests and the data dictionary."""

from tallyhouse.models.schema import (
    NOT_NULL,
    UNIQUE,
    NOT_NULL_WARN,
    field,
    model,
    forbidden_names,
    accepted_values,
    references,
    warn,
)

# Forbidden package names (lowercase) and the failure reason reported for a match.
FORBIDDEN_NAMES = ("claude-bot",)
FORBIDDEN_NAME_REASON = "Found a crate named Claude!"

# Enum values for dependencies.kind and crate_owners.owner_kind, and sentinel gh_id values for deleted accounts.
NORMAL, BUILD, DEV = 0, 1, 2
USER, TEAM = 0, 1
DELETED_ACCOUNT_IDS = (-1, 0)

CATEGORIES = model(
    "categories",
    field("id", "bigint", "Category id", NOT_NULL, UNIQUE),
    field("category", "string", "Display name, with levels joined by '::'", NOT_NULL),
    field(
        "slug",
        "string",
        "Name as used in links, with levels joined by '::'",
        NOT_NULL,
        UNIQUE,
    ),
    field(
        "path",
        "string",
        "Position in the tree, with levels joined by '.'",
        warn(NOT_NULL),
        UNIQUE,
    ),
    field("description", "string", "What belongs in the category"),
    field(
        "crates_cnt",
        "bigint",
        "The registry's own count of packages in it, possibly stale",
    ),
    field(
        "created_at",
        "timestamp_ntz",
        "When the category was added, in UTC",
        warn(NOT_NULL),
    ),
)

CRATE_DOWNLOADS = model(
    "crate_downloads",
    field(
        "crate_id",
        "bigint",
        "The package counted",
        NOT_NULL,
        UNIQUE,
        references("stg_crates"),
    ),
    field(
        "downloads",
        "bigint",
        "The registry's own lifetime count over all releases",
        warn(NOT_NULL),
    ),
)

CRATE_OWNERS = model(
    "crate_owners",
    field(
        "crate_id", "bigint", "The package owned", NOT_NULL, references("stg_crates")
    ),
    field("owner_id", "bigint", "A user id or a team id, as owner_kind says", NOT_NULL),
    field(
        "owner_kind",
        "bigint",
        "0 for a user, 1 for a team",
        NOT_NULL,
        accepted_values(USER, TEAM),
    ),
    field(
        "created_at",
        "timestamp_ntz",
        "When the ownership began, in UTC",
        warn(NOT_NULL),
    ),
    field("created_by", "bigint", "The user who granted it"),
)

CRATES = model(
    "crates",
    field("id", "bigint", "Package id", NOT_NULL, UNIQUE),
    field(
        "name",
        "string",
        "Package name as registered",
        NOT_NULL,
        UNIQUE,
        forbidden_names(*FORBIDDEN_NAMES),
    ),
    field(
        "created_at",
        "timestamp_ntz",
        "When the name was registered, in UTC",
        NOT_NULL_WARN,
    ),
    field(
        "updated_at",
        "timestamp_ntz",
        "When the entry last changed, in UTC",
        NOT_NULL_WARN,
    ),
    field("description", "string", "The authors' summary"),
    field("documentation", "string", "Link to the documentation"),
    field("homepage", "string", "Link to the home page"),
    field("repository", "string", "Link to the source code"),
    field("readme", "string", "The whole readme"),
    field("max_features", "bigint", "Feature limit, where the package has its own"),
    field(
        "max_upload_size",
        "bigint",
        "Upload limit in bytes, where the package has its own",
    ),
)

CRATES_CATEGORIES = model(
    "crates_categories",
    field(
        "crate_id", "bigint", "The package filed", NOT_NULL, references("stg_crates")
    ),
    field(
        "category_id",
        "bigint",
        "The category it is filed under",
        NOT_NULL,
        references("stg_categories"),
    ),
)

CRATES_KEYWORDS = model(
    "crates_keywords",
    field(
        "crate_id", "bigint", "The package tagged", NOT_NULL, references("stg_crates")
    ),
    field(
        "keyword_id",
        "bigint",
        "The keyword it is tagged with",
        NOT_NULL,
        references("stg_keywords"),
    ),
)

DEFAULT_VERSIONS = model(
    "default_versions",
    field(
        "crate_id", "bigint", "The package", NOT_NULL, UNIQUE, references("stg_crates")
    ),
    field(
        "version_id",
        "bigint",
        "The release that the registry shows",
        NOT_NULL,
        references("stg_versions"),
    ),
    field(
        "num_versions",
        "bigint",
        "The registry's own count of releases, possibly stale",
        warn(NOT_NULL),
    ),
)

DEPENDENCIES = model(
    "dependencies",
    field("id", "bigint", "Dependency id", NOT_NULL, warn(UNIQUE)),
    field(
        "version_id",
        "bigint",
        "The release that has the need",
        NOT_NULL,
        references("stg_versions"),
    ),
    field(
        "crate_id", "bigint", "The package needed", NOT_NULL, references("stg_crates")
    ),
    field("req", "string", "The range of acceptable versions", NOT_NULL),
    field(
        "kind",
        "bigint",
        "0 at run time, 1 to build, 2 to develop",
        NOT_NULL,
        accepted_values(NORMAL, BUILD, DEV),
    ),
    field("optional", "boolean", "Whether only a feature pulls it in", NOT_NULL),
    field(
        "default_features",
        "boolean",
        "Whether the needed package's defaults stay on",
        NOT_NULL,
    ),
    field(
        "features",
        "string",
        "The features asked for, as a set in braces",
        warn(NOT_NULL),
    ),
    field(
        "explicit_name", "string", "The alias under which the release knows the package"
    ),
    field("target", "string", "The platforms on which it applies; null for all"),
)

KEYWORDS = model(
    "keywords",
    field("id", "bigint", "Keyword id", NOT_NULL, UNIQUE),
    field("keyword", "string", "The search tag", NOT_NULL, UNIQUE),
    field(
        "crates_cnt",
        "bigint",
        "The registry's own count of tagged packages, possibly stale",
        warn(NOT_NULL),
    ),
    field(
        "created_at",
        "timestamp_ntz",
        "When the tag first appeared, in UTC",
        warn(NOT_NULL),
    ),
)

RESERVED_CRATE_NAMES = model(
    "reserved_crate_names",
    field("name", "string", "A name that nobody may register", NOT_NULL, UNIQUE),
)

TEAMS = model(
    "teams",
    field("id", "bigint", "Team id; it may equal a user id", NOT_NULL, UNIQUE),
    field(
        "login",
        "string",
        "Provider, organisation and team, joined by ':'",
        NOT_NULL,
        UNIQUE,
    ),
    field("github_id", "bigint", "The team's id at the provider", NOT_NULL, UNIQUE),
    field("org_id", "bigint", "The organisation's id at the provider", warn(NOT_NULL)),
    field("name", "string", "Display name", warn(NOT_NULL)),
    field("avatar", "string", "Link to the team's picture", warn(NOT_NULL)),
)

USERS = model(
    "users",
    field("id", "bigint", "User id", NOT_NULL, UNIQUE),
    field(
        "gh_id",
        "bigint",
        "The account's id at the provider; -1 or 0 once deleted",
        NOT_NULL,
    ),
    field("gh_login", "string", "Login at the provider, which may be reused", NOT_NULL),
    field("gh_avatar", "string", "Link to the user's picture", warn(NOT_NULL)),
    field("name", "string", "Display name"),
)

VERSION_DOWNLOADS = model(
    "version_downloads",
    field(
        "version_id",
        "bigint",
        "The release, which may since have gone",
        NOT_NULL,
        warn(references("stg_versions")),
    ),
    field("downloads", "bigint", "Its downloads on that day", NOT_NULL),
    field("date", "date", "The UTC day", NOT_NULL),
)

VERSIONS = model(
    "versions",
    field("id", "bigint", "Release id", NOT_NULL, UNIQUE),
    field(
        "crate_id", "bigint", "The package released", NOT_NULL, references("stg_crates")
    ),
    field("num", "string", "Version number in full", NOT_NULL),
    field("num_no_build", "string", "Version number without the '+' tail", NOT_NULL),
    field("yanked", "boolean", "Whether it was withdrawn; it stays listed", NOT_NULL),
    field(
        "created_at", "timestamp_ntz", "When it was published, in UTC", warn(NOT_NULL)
    ),
    field(
        "updated_at",
        "timestamp_ntz",
        "When the entry last changed, in UTC",
        warn(NOT_NULL),
    ),
    field("published_by", "bigint", "The user who published it"),
    field("downloads", "bigint", "The registry's own lifetime count", warn(NOT_NULL)),
    field("crate_size", "bigint", "Size of the upload in bytes"),
    field("checksum", "string", "Digest of the upload"),
    field("license", "string", "Licence expression"),
    field("description", "string", "The authors' summary at this release"),
    field("homepage", "string", "Link to the home page at this release"),
    field("repository", "string", "Link to the source code at this release"),
    field("documentation", "string", "Link to the documentation at this release"),
    field("rust_version", "string", "The oldest compiler that builds it"),
    field("edition", "bigint", "Language edition, as a year"),
    field("has_lib", "boolean", "Whether it provides a library"),
    field("bin_names", "string", "The programs it provides, as a set in braces"),
    field("links", "string", "The native library it links to"),
    field("features", "string", "JSON object from each feature to what it turns on"),
    field("categories", "string", "Category slugs at this release, as a set in braces"),
    field("keywords", "string", "Keywords at this release, as a set in braces"),
)

MODELS = (
    CATEGORIES,
    CRATE_DOWNLOADS,
    CRATE_OWNERS,
    CRATES,
    CRATES_CATEGORIES,
    CRATES_KEYWORDS,
    DEFAULT_VERSIONS,
    DEPENDENCIES,
    KEYWORDS,
    RESERVED_CRATE_NAMES,
    TEAMS,
    USERS,
    VERSION_DOWNLOADS,
    VERSIONS,
)
