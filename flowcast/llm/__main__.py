"""The corpus jobs as commands: ``python -m flowcast.llm JOB --data-dir FOLDER [options]``."""

from flowcast import cli
from flowcast.llm import jobs

if __name__ == "__main__":
    cli.main(modules=[jobs])
