from dimlake.sources.files import Folder, TempFolderManager


def test_publish_text_does_not_overwrite_existing_file(spark, folder):
    root = Folder(spark, folder)
    assert root.publish_text("log/1.json", "fïrst")
    assert not root.publish_text("log/1.json", "second")
    assert root.read_text("log/1.json") == "fïrst"
    assert root.matching("log/*") == ["log/1.json"]


def test_temp_folder_manager_removes_only_owned_folders(spark, tmp_path):
    manager = TempFolderManager(spark, str(tmp_path))
    owned_folder = manager.claim("work-")
    for name in (owned_folder, "foreign"):
        (tmp_path / name).mkdir()
    for path in ("foreign", "", f"{owned_folder}/../foreign"):
        assert not manager.remove_if_owned(path)
    assert manager.remove_if_owned(owned_folder)
    assert manager.matching("*") == ["foreign"]
