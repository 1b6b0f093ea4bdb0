"""Resolve Spark paths and Hadoop configuration to Arrow filesystems, for byte-range reads in Python tasks."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyarrow import fs

# Matches a path's scheme and authority. Spark lists paths unescaped, so the rest cannot be parsed as a URI.
ROOT_PATTERN = r"^(?:[^:/]+:(?://[^/]*)?)?"

# Maps Hadoop S3 config keys to the corresponding Arrow option names.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


@dataclass(frozen=True)
class FileSystemSpec:
    """The class name, path prefix and constructor options of an Arrow filesystem."""

    kind: str
    prefix: str = ""
    # Options may contain credentials, so keep them out of logs and error messages.
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def connect(self) -> fs.FileSystem:
        return getattr(fs, self.kind)(**self.options)


def resolve_filesystem(
    root: str, get_conf: Callable[[str], str | None]
) -> FileSystemSpec | None:
    """Resolve the Arrow filesystem for paths under ``root`` from Hadoop config, or None if only Spark can read them."""
    scheme, _, authority = root.partition(":")
    authority = authority.removeprefix("//")
    match scheme:
        case "" | "file":
            return FileSystemSpec("LocalFileSystem")
        case "hdfs":
            return FileSystemSpec(
                "HadoopFileSystem",
                options={"host": root if authority else "default", "port": 0},
            )
        case "s3" | "s3a" | "s3n":
            return _resolve_s3(authority, get_conf)
        case "gs" if not get_conf("fs.gs.auth.service.account.json.keyfile"):
            return FileSystemSpec("GcsFileSystem", authority)
        case "abfs" | "abfss" | "wasb" | "wasbs":
            container, _, host = authority.partition("@")
            if key := get_conf(f"fs.azure.account.key.{host}"):
                return FileSystemSpec(
                    "AzureFileSystem",
                    container,
                    {"account_name": host.split(".")[0], "account_key": key},
                )
    return None


def _resolve_s3(
    bucket: str, get_conf: Callable[[str], str | None]
) -> FileSystemSpec | None:
    def get_bucket_conf(name: str) -> str | None:
        return get_conf(f"fs.s3a.bucket.{bucket}.{name}") or get_conf(f"fs.s3a.{name}")

    options = {
        option: value
        for name, option in _S3_OPTIONS.items()
        if (value := get_bucket_conf(name))
    }
    if get_bucket_conf("connection.ssl.enabled") == "false":
        options["scheme"] = "http"
    # Arrow cannot assume a role using explicit access keys.
    return (
        None
        if {"access_key", "role_arn"} <= set(options)
        else FileSystemSpec("S3FileSystem", bucket, options)
    )
