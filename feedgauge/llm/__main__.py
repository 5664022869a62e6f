from feedgauge.llm.cli import COMMANDS, run_and_write

run_and_write(COMMANDS)
