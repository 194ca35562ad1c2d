"""Raw file helpers for path handling, file stream options and restoring files from a table."""

import re
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from trendlens.storage.filesystem import Folder

# Spark's readers skip names starting with a dot or underscore, and fail on names with a colon.
_PLAIN_FILE_NAME = r"\A[^._/:][^/:]*\z"
# Regex pattern and replacement that convert a Hadoop URI scheme to its Arrow equivalent.
ARROW_SCHEME = (r"\As3[an]:", "s3:")


def source_file_name(uri_column: str = "_metadata.file_path") -> Column:
    """Extract the decoded file name from a URI column, by default the row's source file path."""
    return expr(
        f"url_decode(replace(substring_index({uri_column}, '/', -1), '+', '%2B'))"
    )


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def build_file_stream_options(files_per_batch: int | None = None) -> dict[str, str]:
    """Build file stream source options that prevent files from being skipped due to age."""
    options = {"maxFileAge": "36500d"}
    if files_per_batch is not None:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return options


def restore_files(files: DataFrame, folder: str) -> None:
    """Write each row's `content` to `folder/<file_name>` as UTF-8, from the executors.

    Each file is written to a temporary path and then renamed, so readers never see a partial file.
    Nothing is overwritten: task retries skip identical files, and conflicting content is an error.
    """
    target = Folder(files.sparkSession, folder)
    target.create()
    uri = re.sub(*ARROW_SCHEME, quote(target.uri, safe=":/@"))

    # Nested, with local imports, so that it runs on executors without this package installed.
    def write_files(batches):
        import uuid

        from pyarrow.fs import FileSystem

        filesystem, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                path, data = f"{root}/{name}", content.as_buffer()
                if filesystem.get_file_info(path).is_file:
                    with filesystem.open_input_file(path) as existing:
                        if not existing.read_buffer().equals(data):
                            raise FileExistsError(f"{path} exists with other content")
                    continue
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(data)
                filesystem.move(temp_path, path)
            yield batch.select(["file_name"])

    validated = files.selectExpr(
        f"IF(file_name RLIKE r'{_PLAIN_FILE_NAME}', file_name, "
        "raise_error(concat('not a plain file name: ', file_name))) AS file_name",
        "content",
    )
    validated.mapInArrow(write_files, "file_name string").write.format("noop").mode(
        "append"
    ).save()
