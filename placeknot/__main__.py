from placeknot.cli import main

main()
