"""Run a corpus job: `python -m touchline.llm <job> --input DIR --output DIR`."""

from touchline import catalog, cli
from touchline.llm import jobs

cli.main(offered=catalog.discover_jobs([jobs]))
