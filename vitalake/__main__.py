"""Command line: run one job over a folder of landed tables and write its result.

    python -m vitalake list
    python -m vitalake run <job> <source_dir> <output_dir>

The result is written as Parquet to ``output_dir``, which must not exist yet.
"""

from __future__ import annotations

import inspect
import sys

from vitalake.plans import message_jobs, patient_jobs, reading_jobs, stream_jobs

MODULES = (reading_jobs, patient_jobs, message_jobs, stream_jobs)


def jobs() -> dict:
    """Every job function of the plans modules: public, taking ``(spark, source_dir)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return found


def main(argv: list[str]) -> int:
    if argv[:1] == ["list"]:
        print("\n".join(sorted(jobs())))
        return 0
    if len(argv) == 4 and argv[0] == "run" and argv[1] in jobs():
        from vitalake.session import lake_session

        spark = lake_session(f"vitalake-{argv[1]}")
        jobs()[argv[1]](spark, argv[2]).write.parquet(argv[3])
        return 0
    print(__doc__, file=sys.stderr)
    return 2


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
