from stockroute.cli import main

main()
