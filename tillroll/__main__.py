"""Run one job from the command line and show or save its result.

    python -m tillroll JOB DATA_DIR [--out PATH] [--master local[8]] [--show N]

JOB is any public job of ``tillroll.plans`` (for example ``customers_etl`` or
``top_percent_customers``). With ``--out`` the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from tillroll.plans import feeds, loads, merges, reports, segmentation
from tillroll.session import build_session

MODULES = (reports, feeds, loads, merges, segmentation)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            params = list(signature.parameters)
            returns_frame = signature.return_annotation in ("DataFrame", "DataFrame | None")
            if (fn.__module__ == module.__name__ and not name.startswith("_") and returns_frame
                    and params[:2] == ["spark", "data_dir"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
