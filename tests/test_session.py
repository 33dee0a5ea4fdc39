from tabulon.session import checkpoint_root, new_output_dir, write_table


def test_outputs_go_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_output_dir(spark, "job"), new_output_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    back = write_table(spark.range(3), a)
    assert sorted(r.id for r in back.collect()) == [0, 1, 2]
