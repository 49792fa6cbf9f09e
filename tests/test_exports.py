import shutil

import pytest

from ledgerstar.plans import feed
from ledgerstar.runtime.files import Folder
from ledgerstar.sinks.export import list_replaced_exports
from tests.support import list_data_files


@pytest.mark.parametrize(
    "plan, folder",
    [
        (feed.tx_ndjson_export, "transaction_lines"),
        (feed.entity_dictionary_export, "bank_dictionary"),
    ],
)
def test_text_reader_sees_no_duplicates_after_export_rerun(
    spark, data_root, tmp_path, plan, folder
):
    original_dir = tmp_path / "own"
    copied_dir = tmp_path / "inherited"
    data_dir = str(data_root / "sf0.001")
    record_count = plan(spark, data_dir, str(original_dir)).count()
    shutil.copytree(original_dir, copied_dir)
    for target in (original_dir, copied_dir):
        assert plan(spark, data_dir, str(target)).count() == record_count > 0
        for df in (
            spark.read.text(str(target / folder)),
            spark.read.text(str(target), recursiveFileLookup=True),
        ):
            assert (
                df.columns == ["value"]
                and df.filter("value NOT LIKE 'fecha_corte;%'").count() == record_count
            )

    assert list_replaced_exports(Folder(spark, str(original_dir))) == []
    (retained_export,) = list_replaced_exports(Folder(spark, str(copied_dir)))
    assert list_data_files(retained_export)
