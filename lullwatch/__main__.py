from lullwatch.cli import main

main()
