from snapshot_lake.cli import main

main()
