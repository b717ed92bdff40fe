"""Command line: geocode address CSV files, or generate (and geocode) synthetic members.

    python -m geoforge geocode --gazetteer GAZ.parquet --out DIR FILE.csv [FILE.csv ...] [--stop-on-error]
    python -m geoforge generate -x N -n NAMES -a ADDRESSES --out DIR [--seed S] [--password P] [--gazetteer GAZ]

A gazetteer is a parquet table with address, city, state, zip, country, lat
and lng columns.  Outputs are folders of CSV part files with CRLF line ends
(concatenate the parts in name order) plus a parquet rejects table, whose last
version ``geoforge.plans.jobs.read_latest_version`` reads from ``DIR/rejects``.
"""

from __future__ import annotations

import argparse
import sys

from geoforge.session import command_session


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="geoforge", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    g = sub.add_parser("geocode", help="geocode headerless address CSV files against a gazetteer")
    g.add_argument("files", nargs="+")
    g.add_argument("--gazetteer", required=True)
    g.add_argument("--out", required=True)
    g.add_argument("--stop-on-error", action="store_true", help="keep only the lines before each file's first failure")
    n = sub.add_parser("generate", help="generate synthetic members from a name list and an address list")
    n.add_argument("-x", "--count", type=int, required=True)
    n.add_argument("-n", "--names", required=True)
    n.add_argument("-a", "--addresses", required=True)
    n.add_argument("--out", required=True)
    n.add_argument("--seed", type=int, default=42)
    n.add_argument("--password", default="changeme")
    n.add_argument("--gazetteer", help="also geocode the generated addresses against this gazetteer")
    n.add_argument("--include-first", action="store_true",
                   help="also draw the first line of each list (by default it is treated as a header)")
    args = p.parse_args(argv)

    from geoforge.plans import jobs
    from geoforge.sources.files import read_address_pool, read_name_pool

    spark = command_session()
    if args.command == "geocode":
        gaz = spark.read.parquet(args.gazetteer)
        out = jobs.geocode_file(spark, args.files, gaz, args.out, "stop" if args.stop_on_error else "keep")
    else:
        names, addrs = read_name_pool(spark, args.names), read_address_pool(spark, args.addresses)
        if args.gazetteer:
            out = jobs.generate_and_geocode_files(
                spark, names, addrs, spark.read.parquet(args.gazetteer), args.count, args.seed, args.password, args.out,
                skip_first=not args.include_first,
            )
        else:
            out = jobs.generate_files(spark, names, addrs, args.count, args.seed, args.password, args.out,
                                      skip_first=not args.include_first)
    for name, path in out.items():
        print(f"{name}: {path}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
