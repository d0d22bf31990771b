from lakeforge.cli import main

main()
