"""Small edge-case tables for the tests. All names and values, including the malformed files, are synthetic."""

from __future__ import annotations

import io
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seriesmill.sources.tables import SCHEMAS

TICKERS = (
    "HOT",
    "hot",
    "NULL",
    "BRK.B",
    'A,"B" ',
    "Écu",
    "THIN",
    "NOCLOSE",
    "LATE",
    "UNLISTED",
)


def _float_or_random_null(rng, value, null_rate=0.08):
    return None if rng.random() < null_rate else float(value)


def _hours(first_day, n_days):
    return [
        first_day + timedelta(days=day, hours=hour)
        for day in range(n_days)
        for hour in range(17, 23)
    ]


def minute_bars(rng):
    rows = []
    hours = _hours(datetime(2023, 9, 28), 5) + _hours(datetime(2023, 10, 24), 16)
    for i, ticker in enumerate(TICKERS):
        price = 20.0 * (i + 1)
        for hour in hours:
            if (
                rng.random() < {"THIN": 0.9, "HOT": 0}.get(ticker, 0.1)
                or ticker == "LATE"
                and hour.month < 11
            ):
                continue
            for second in rng.choice(
                [0, 1799, 1800, 1800, 2700, 3539, 3540],
                size=12 if ticker == "HOT" else 3,
            ):
                price += round(rng.normal(0, 0.2), 2)
                prices = [
                    _float_or_random_null(rng, price + offset)
                    for offset in (0, 0.5, -0.5, 0.1)
                ]
                prices[3] = (
                    None
                    if ticker == "NOCLOSE"
                    else 0.0 if rng.random() < 0.004 else prices[3]
                )
                volume = int(
                    rng.choice([0, 10, 250, 3_000_000_000], p=[0.3, 0.4, 0.29, 0.01])
                )
                rows.append(
                    (ticker, hour + timedelta(seconds=int(second)), *prices, volume)
                )
    rows += rows[::17]
    # IDs are shuffled, partly negative and widely spaced, so neither row order nor their low bits give the bar order.
    ids = (rng.permutation(len(rows)) - 900) * (2**44 + 1)
    return [(int(bar_id), *row) for bar_id, row in zip(ids, rows)]


def bar_files(rng):
    valid_line = "20231108,173000,1.5,2,1,1.75,10"
    long_body = "".join(
        f"20231108,17{minute % 45:02}00,{minute}.5,,1,-2.,{minute}\n"
        for minute in range(70)
    )
    malformed_lines = (
        "20230229,173000,1,1,1,1,1",
        "20231108,240000,1,1,1,1,1",
        "20231108,173060,1,1,1,1,1",
        "20231108,173000,1,1,1,1",
        "20231108,173000,1,1,1,1,1,1",
        "20231108,173000,1,NaN,1,1,1",
        "20231108,173000,1d,1,1,1,1",
        "20231108,173000, 1,1,1,1,1",
        "20231108,173000,1,1,1,1,",
        "20231108,173000,1,1,1,1,1.0",
        "20231108,173000,1,1,1,1,9223372036854775808",
        "date,time,open,high,low,close,volume",
        f"{valid_line}\r{valid_line}",
        " ",
    )
    return [
        ("HOT.csv", long_body),
        (
            "hot.csv",
            f"{valid_line}\r\n\r\n{valid_line}\r\n20231108,173000,,,,,9223372036854775807",
        ),
        ("NULL.csv", f"\n{valid_line}\n20240310,023000,1,1,1,1,0\n"),
        ("A.csv.B +1%.csv", valid_line),
        ("EMPTY.csv", ""),
        ("BLANK.csv", "\r\n\n"),
        *(
            (f"BAD{i}.csv", f"{valid_line}\n{line}\n")
            for i, line in enumerate(malformed_lines)
        ),
    ]


def listings(rng):
    sectors = ("Chips, Tools: Énergie", None, "Banks", "banks")
    tickers = [*TICKERS[:-1], "ABSENT", "Hot", "EMPTY"]
    return [
        (ticker, sectors[i % 4], i % 4 != 2 and i > 0)
        for i, ticker in enumerate(tickers)
    ]


def step_embeddings(rng):
    hours = _hours(datetime(2023, 10, 24), 12)
    centroids = rng.normal(size=(14, 32))
    lengths = dict(zip(TICKERS, (70, 1, 2, 3, 34, 34, 9, 10))) | {
        f"T{i}": 5 for i in range(19)
    }
    rows = []
    for ticker, length in lengths.items():
        for hour in hours[:length]:
            vector = (
                centroids[rng.integers(14)] + rng.normal(0, 0.2, 32)
            ) * np.linspace(0.2, 2, 32)
            vector = (
                centroids[0].copy()
                if ticker == "T3"
                else vector * (25 if ticker == "BRK.B" else 1)
            )
            vector[19] = 0.1
            rows.append((ticker, hour, vector.tolist()))
    return rows


def meter_files(rng):
    def build_csv(meter_names, start, n_steps, cell_fn):
        times = [
            start + timedelta(minutes=15 * step)
            for step in range(n_steps)
            if step % 11 not in (3, 4, 5, 6, 7)
        ]
        lines = [
            ";".join([f'"{time}"', *(cell_fn(name, time) for name in meter_names)])
            for time in times + times[:2]
        ]
        return (
            "\n".join([";".join(f'"{name}"' for name in ("", *meter_names)), *lines])
            + "\n"
        )

    def make_cell(name, time):
        if name in ("just in time", "too late"):
            return (
                "1,5"
                if time >= datetime(2012, 1, 7, 17, 15 * (name == "too late"))
                else "0"
            )
        return str(rng.choice(["", "ERR", "12,25", "3", "0,1"]))

    zero_sum_lines = "".join(
        f'"2012-01-02 0{hour}:00:00";{value}\n'
        for hour, value in enumerate(("0,1", "0,2", "-0,3"))
    )
    return [
        (
            "a.txt",
            build_csv(
                ["M1", "m1", "Zähler;2"], datetime(2011, 12, 31, 20), 40, make_cell
            ),
        ),
        (
            "b.txt",
            build_csv(
                ["too late", "m1", "just in time", "M1"],
                datetime(2012, 1, 7, 15),
                30,
                make_cell,
            ),
        ),
        ("c.txt", '"";"cancels"\n' + zero_sum_lines),
        ("d.txt", '"";"never read"\n'),
    ]


def station_readings(rng):
    end, rows = datetime(2021, 3, 15, 5), []
    for station, (length, end_offset) in enumerate(
        ((620, 0), (470, 9), (56, 0), (55, 0), (12, 3000), (1, 0), (5, 0))
    ):
        for lag in range(length):
            if 0 < lag < length - 1 and rng.random() < 0.03:
                continue
            time = end - timedelta(hours=lag + end_offset)
            signal = np.sin(2 * np.pi * time.hour / 24) + rng.normal(0, 0.1, 4)
            values = [
                _float_or_random_null(
                    rng, round(10 * (station + 1) + 3 * value, 2), 0.001
                )
                for value in signal
            ]
            values[1] = {1: 0.1, 2: None}.get(station, values[1])
            values[3] = None if station == 2 and lag % 5 == 0 else values[3]
            rows.append((station, time, *values))
    return rows + rows[::9] + rows[:1] * 40


def forecast_samples(rng):
    rows = [
        (
            station,
            path,
            datetime(2021, 3, 15, hour),
            _float_or_random_null(
                rng, rng.integers(5, 40) / 2, 1 if hour == 2 else 0.1
            ),
        )
        for station, n_paths in ((0, 60), (1, 5), (2, 2), (3, 1), (99, 4))
        for path in range(n_paths)
        for hour in range(1, 8)
    ]
    return rows + rows[::5]


def kpi_points(rng):
    steps = np.arange(400)
    noise = rng.normal(size=(8, 400))
    long_noise = np.random.default_rng(8).normal(size=1100)
    flat = np.full(400, 0.1)
    flat[300:] = 0.7
    flat[[205, 206, 390]] = 5
    bursts = 50 + 0.1 * noise[4]
    bursts[150:230] *= 1.2 ** np.arange(1, 81)
    series_specs = {
        "cycle": (50 + 5 * np.sin(steps / 8) + noise[0], 400, 0.5),
        "Cycle": (noise[1], 130, 0.5),
        "walk": (100 + noise[2].cumsum(), 300, 0.5),
        "twice": (noise[3].cumsum().cumsum(), 200, 1),
        "runaway": (noise[5].cumsum().cumsum().cumsum().cumsum().cumsum(), 160, 0),
        "flat": (flat, 400, 0.5),
        "ramp": (0.25 * steps, 140, 0.5),
        "zero": (np.where(steps % 50 == 45, 3.0, 0.0), 150, 0.4),
        "bursts": (bursts, 300, 0.5),
        "three": (noise[6], 3, 0.5),
        "one_t1": (noise[7], 1, 0),
        "long": (20 + np.convolve(long_noise, [1, 0.8, 0.5], "same"), 1100, 1),
    }
    rows = []
    for i, (kpi, (values, length, train_fraction)) in enumerate(series_specs.items()):
        times = 1552176000 + (60, 300)[i % 2] * np.cumsum(
            rng.choice([1, 1, 1, 1, 1, 1, 1, 1, 2, 40], length)
        )
        for step, time in enumerate(times):
            is_anomaly = step % 70 >= 56 or step == 205
            spike = 30 * (
                kpi in ("cycle", "walk") and step in (197, 266, 277, 343, 344, 371)
            )
            reading = _float_or_random_null(
                rng, values[step] + spike, 0.02 * (kpi in ("cycle", "walk", "Cycle"))
            )
            rows.append(
                (
                    kpi,
                    1 + (step >= train_fraction * length),
                    int(time),
                    reading,
                    int(is_anomaly),
                )
            )
    rows += [("blank", 1, 60 * step, None, 0) for step in (2, 4, 7)]
    return rows + rows[::13] + rows[:1] * 40


def metric_files(rng):
    def build_csv(header, line_template, length, *extra_lines):
        values = (
            np.sin(np.arange(length) / 4)
            + rng.normal(0, 0.1, length)
            + 6 * (np.arange(length) % 60 == 59)
        )
        lines = (
            line_template.format(
                step=i, time=1416722400 + 3600 * i, value=value, label=int(i % 60 == 59)
            )
            for i, value in enumerate(values)
        )
        return "\n".join([header, *lines, *extra_lines]) + "\n"

    a1_format = ("timestamp,value,is_anomaly", "{step},{value:.3f},{label}")
    edge_case_lines = (
        "3,,1",
        "4,NaN,0",
        "5,1e999,0",
        "6,2.5,2",
        "7.5,2.5,0",
        "restarted",
        "8,9",
        "-2,1e1,0",
    )
    return [
        ("A1Benchmark/real_1.csv", build_csv(*a1_format, 200, *edge_case_lines)),
        ("A1Benchmark/real_2.csv", build_csv(*a1_format, 1)),
        ("A1Benchmark/real_3.csv", ""),
        ("A1Benchmark/Real_4.csv", build_csv(*a1_format, 5)),
        (
            "A2Benchmark/synthetic_1.csv",
            build_csv("is_anomaly,value,timestamp", "{label},{value:.3f},{time}", 130),
        ),
        (
            "A3Benchmark/A3Benchmark-TS1.csv",
            build_csv("timestamps,value,x,anomaly", "{time},{value:.3f},1,{label}", 70),
        ),
        ("A3Benchmark/A3Benchmark-TS2.csv", build_csv(*a1_format, 5)),
        (
            "A3Benchmark/A3Benchmark_all.csv",
            build_csv("timestamps,value,anomaly", "{time},{value:.3f},{label}", 5),
        ),
        (
            "A4Benchmark/A4Benchmark-TS1.csv",
            build_csv("timestamps,value,anomaly", "{time},{value:.3f},{label}", 3),
        ),
    ]


def labeled_series(rng):
    def make_readings(frequency, length, n_channels):
        signal = (
            np.sin(frequency * np.arange(length)[:, None] + rng.random(n_channels))
            * 3
            * frequency
        )
        return [
            [_float_or_random_null(rng, value, 0.02) for value in step]
            for step in signal + rng.normal(0, 0.1, signal.shape)
        ]

    rows = []
    for dataset, n_channels, frequency_by_class, n_train, n_test in (
        ("pair", 1, {"10": 0.3, "9": 1.5}, 64, 20),
        ("moves", 3, {"wave": 0.2, "Wave": 0.8, "écart": 1.6}, 33, 15),
        ("lone", 1, {"only": 0.5}, 3, 2),
        ("untrained", 1, {"any": 0.5}, 0, 2),
    ):
        for i in range(n_train + n_test):
            label = list(frequency_by_class)[i % len(frequency_by_class)]
            readings = make_readings(
                frequency_by_class[label], int(rng.integers(18, 25)), n_channels
            )
            rows.append((dataset, "train" if i < n_train else "test", label, readings))
    duplicate_readings = rows[0][3]
    rows += [
        ("pair", split, label, duplicate_readings)
        for split in ("train", "test")
        for label in ("9", "10", "9")
    ]
    rows += [("moves", split, "wave", [[None] * 3] * 30) for split in ("train", "test")]
    rows += [
        ("moves", "test", "shrug", make_readings(1, 2, 3)),
        ("pair", "train", "9", [[None]] * 4 + make_readings(1.5, 9, 1)),
    ]
    return [
        (int(case_id) * 10**12, *row)
        for case_id, row in zip(rng.permutation(len(rows)) - 20, rows)
    ]


def archive_files(rng):
    def to_npy_bytes(array):
        buffer = io.BytesIO()
        np.save(buffer, array)
        return buffer.getvalue()

    matrix = rng.normal(size=(45, 3))
    matrix[:27, 1], matrix[:, 2], matrix[4, 0] = np.nan, 0.1, np.nan
    train_tsv = "".join(
        f"{(2, 10, -1)[i % 3]}\t{i}\tNaN\t{i % 7}e-1\n" for i in range(40)
    )
    hours = [
        datetime(2022, 3, 12, 12) + timedelta(hours=hour)
        for hour in range(48)
        if hour % 9 != 4
    ]
    wide_lines = [
        f"{time},{i}.1,{'' if i % 7 == 0 else -i},0.5"
        for i, time in enumerate(hours + hours[6:9])
    ]
    stacked_lines = [
        f"{time},{'' if i == 9 else i / 4},{'nN'[i % 5 == 4]}orth"
        for i, time in enumerate(hours)
    ]
    text_files = {
        "univariate/a_TEST_TRAIN.tsv": train_tsv + "\n2.0\t1\n2.0\t1\n",
        "univariate/a_TEST_TEST.tsv": "2e0\t5\t6\n7\tNaN\t1",
        "univariate/flat_TRAIN.tsv": "1\t0.1\t0.1\t0.1\n",
        "univariate/flat_TEST.tsv": "1\t0.4\n",
        "univariate/orphan_TEST.tsv": "1\t2\t3\n",
        "multivariate/m_TRAIN.arff": "% note\n@relation m\n  @attribute x numeric\n\n@data\n"
        + "".join(
            f"'{i},?,3\\n?,?,?\\n0.1,0.1,0.1',{('up', 'Up', 'écart bas')[i % 3]}\n"
            for i in range(20)
        )
        + '"1e1,2\\n?,?\\n0.1,0.1",up\n',
        "multivariate/m_TEST.arff": "@data\n'1,2\\n3,4\\n5,?',unseen\n  % late note\n'1\\n2\\n3',Up",
        "wide/w.v2.csv": "\n".join(["when,north,North,dock é.b", *wide_lines]) + "\n",
        "wide/never.csv": ",a,b\n2022-01-01 00:00:00,1,\n",
        "wide/header.csv": ",a\n",
        "stacked/s.csv": "\n".join(
            [",target,item_id", *stacked_lines, f"{hours[2]},,north"]
        )
        + "\n",
        "stacked/t.csv": "t,item_id,target\n2022-01-01 03:00:00,NULL,1\n2022-01-01 00:00:00,north,2e1\n",
        "lookup/codes.yaml": "# note: 1\nNULL: 1\nFALSE: 2\n\n0071: 3\n'NULL': 4\n\"a: b\": -5\nnull: 6\n'O'K': 7\n",
        "lookup/notes.txt": "ignored: 1\n",
    }
    return [
        *((path, text.encode()) for path, text in text_files.items()),
        ("matrix/plain.npy", to_npy_bytes(matrix)),
        (
            "matrix/columns.npy",
            to_npy_bytes(np.asfortranarray(matrix[:10].astype(">f4"))),
        ),
        ("matrix/integers.npy", to_npy_bytes(np.arange(10, dtype=">i4").reshape(5, 2))),
        ("matrix/single.npy", to_npy_bytes(np.ones((1, 2), np.int64))),
        ("matrix/cut.npy", to_npy_bytes(matrix)[:-1]),
        ("matrix/stub.npy", to_npy_bytes(matrix)[:40]),
        ("matrix/nothing.npy", b""),
        ("matrix/vector.npy", to_npy_bytes(np.ones(4))),
        ("matrix/objects.npy", to_npy_bytes(np.array([[{}, 1]], dtype=object))),
    ]


def encoder_weights(rng):
    rows = []
    for n_inputs in (1, 3, 11):
        convolutions = [
            (block, layer, 16, 3) for block in range(4) for layer in ("conv1", "conv2")
        ]
        for block, layer, in_channels, kernel_size in [
            (0, "input", n_inputs, 1),
            *convolutions,
            (3, "skip", 16, 1),
        ]:
            for out_channel in range(16):
                kernel = rng.normal(
                    0, (in_channels * kernel_size) ** -0.5, (in_channels, kernel_size)
                )
                rows.append(
                    (
                        n_inputs,
                        block,
                        layer,
                        out_channel,
                        rng.normal(0, 0.1),
                        kernel.tolist(),
                    )
                )
    return rows


def forecaster_weights(rng):
    layers = (("gate", 34, 32), ("update", 34, 32), ("head", 32, 2))
    return [
        (
            layer,
            out_index,
            rng.normal(0, 0.1),
            rng.normal(0, n_inputs**-0.5, n_inputs).tolist(),
        )
        for layer, n_inputs, n_outputs in layers
        for out_index in range(n_outputs)
    ]


def write_rows(path: Path, schema: str, rows: list[tuple]) -> None:
    """Write tuples to a Parquet file using a Spark DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        path,
    )


def write_edge_case_tables(output_dir: Path) -> None:
    """Write each edge-case table to Parquet with its rows in random order."""
    for build_rows in (
        minute_bars,
        bar_files,
        listings,
        step_embeddings,
        meter_files,
        station_readings,
        forecast_samples,
        kpi_points,
        metric_files,
        labeled_series,
        archive_files,
        encoder_weights,
        forecaster_weights,
    ):
        rng = np.random.default_rng(7)
        rows = build_rows(rng)
        shuffled = [rows[i] for i in rng.permutation(len(rows))]
        write_rows(
            output_dir / f"{build_rows.__name__}.parquet",
            SCHEMAS[build_rows.__name__],
            shuffled,
        )
