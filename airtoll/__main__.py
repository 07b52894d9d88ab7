from airtoll.cli import main

main()
