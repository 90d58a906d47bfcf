"""Test that long pipelines release the memory held by completed jobs."""

from cardsieve.llm import long_lines
from cardsieve.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import make_documents_df


def test_line_dedup_releases_memory_before_long_line_join(spark, monkeypatch):
    jvm, is_released = spark.sparkContext._jvm, []
    strong_ref = jvm.java.util.concurrent.atomic.AtomicReference(jvm.java.lang.Object())
    weak_ref = jvm.java.lang.ref.WeakReference(strong_ref.get())
    # Like a completed job's plan, the object survives a GC cycle before it becomes unreachable.
    jvm.System.gc()
    strong_ref.set(None)

    def spy_near_copies(*args, original=long_lines.near_copies):
        is_released.append(weak_ref.get() is None)
        return original(*args)

    monkeypatch.setattr(long_lines, "near_copies", spy_near_copies)
    deduped_df = remove_repeated_lines(make_documents_df(spark, [(1, "a\nb\na")]))
    assert is_released == [True] and deduped_df.first().text == "a\nb"
