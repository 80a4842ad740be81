"""Run one named job over a folder of landed tables.

    python -m marketlake <job> <folder> [--output PATH] [--show N]

Without ``--output`` the first rows are printed; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from marketlake import session
from marketlake.plans import assets, dashboard, governance, investing, lake, market, pricing, streams, upkeep, volume

MODULES = [market, pricing, assets, dashboard, volume, governance, streams, lake, upkeep, investing]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if not inspect.isfunction(fn) or name.startswith("_") or fn.__module__ != module.__name__:
                continue
            parameters = inspect.signature(fn).parameters.values()
            if [p.name for p in parameters if p.default is p.empty] == ["spark", "folder"]:
                found[name] = fn
    return found


def main() -> None:
    available = jobs()
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args()
    # The master is spark-submit's; without one Spark runs locally.
    spark = session.configure(session.SparkSession.builder.appName(args.job).getOrCreate())
    result = available[args.job](spark, args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
