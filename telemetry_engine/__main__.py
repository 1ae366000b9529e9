from telemetry_engine.cli import main

main()
